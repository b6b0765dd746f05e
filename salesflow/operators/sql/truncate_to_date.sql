-- The parsed sale date without its time of day.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, fecha::DATE AS fecha FROM prepared_nofill ORDER BY row_pos
