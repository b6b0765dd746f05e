-- The stored table after replacing only the months present in a new load.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, new_months AS (SELECT DISTINCT year(fecha) AS y, month(fecha) AS m FROM conformed)
SELECT fecha, producto, categoria, cantidad, precio_unitario, total, cliente_id, region, vendedor
FROM ventas_loaded
WHERE (year(fecha), month(fecha)) NOT IN (SELECT (y, m) FROM new_months)
UNION ALL
SELECT fecha, producto, categoria, cantidad, precio_unitario, total, cliente_id, region, vendedor FROM conformed
