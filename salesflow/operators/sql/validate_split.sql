-- Every prepared row marked valid or not.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, valido FROM prepared ORDER BY row_pos
