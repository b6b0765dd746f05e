-- Salesperson and customer with fill-in values.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, vendedor, cliente_id FROM prepared ORDER BY row_pos
