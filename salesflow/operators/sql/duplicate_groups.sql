-- Groups of at least two repeated sales.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT min(row_pos) AS primera_pos, count(*)::BIGINT AS filas, count(DISTINCT source_file)::BIGINT AS archivos,
       fecha, producto, cantidad, precio_unitario, cliente_id
FROM prepared GROUP BY fecha, producto, cantidad, precio_unitario, cliente_id HAVING count(*) >= 2 ORDER BY 1
