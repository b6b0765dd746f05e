-- Sale keys whose row counts differ between the stored table and a new load of the feed.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, sides AS (
  SELECT fecha, producto, cantidad, precio_unitario, cliente_id, 1 AS o, 0 AS n FROM ventas_loaded
  UNION ALL
  SELECT fecha, producto, cantidad, precio_unitario, cliente_id, 0, 1 FROM conformed
), counts AS (
  SELECT fecha, producto, cantidad, precio_unitario, cliente_id, sum(o) AS n_old, sum(n) AS n_new
  FROM sides GROUP BY fecha, producto, cantidad, precio_unitario, cliente_id
)
SELECT fecha, producto, cantidad, precio_unitario, cliente_id, n_old::BIGINT AS n_old, n_new::BIGINT AS n_new,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS cambio
FROM counts WHERE n_old <> n_new ORDER BY ALL
