-- Line totals recomputed from quantity and price.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, total FROM prepared_nofill ORDER BY row_pos
