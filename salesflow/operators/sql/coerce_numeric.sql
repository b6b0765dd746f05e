-- Quantity and unit price as numbers.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, cantidad_signed AS cantidad, precio_unitario FROM prepared_nofill ORDER BY row_pos
