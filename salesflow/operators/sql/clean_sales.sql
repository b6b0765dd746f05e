-- The clean rows of the feed.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, fecha::DATE AS fecha, producto, categoria, cantidad, precio_unitario, total, cliente_id, region,
       vendedor, notas
FROM ranked WHERE rn = 1 AND valido ORDER BY row_pos
