-- Absolute quantities and whether each was negative.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, cantidad, coalesce(cantidad_signed < 0, false) AS was_negative FROM prepared_nofill ORDER BY row_pos
