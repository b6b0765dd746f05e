-- The five text columns with outer white space removed.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, producto, categoria, region, vendedor, cliente_id FROM trimmed ORDER BY row_pos
