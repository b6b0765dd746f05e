-- The sale date parsed from its accepted layouts.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, fecha FROM prepared_nofill ORDER BY row_pos
