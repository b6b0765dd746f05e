-- The ten customer groups with most revenue, ties at the cut included.
WITH g AS (
  SELECT min(cliente_id) AS cliente_id, sum(total) AS t, count(*) AS n
  FROM ventas_loaded WHERE cliente_id IS NOT NULL GROUP BY lower(strip_accents(rtrim(cliente_id)))
), r AS (SELECT *, rank() OVER (ORDER BY t DESC) AS puesto FROM g)
SELECT cliente_id, t::DECIMAL(22,2) AS total_ventas, n::BIGINT AS total_transacciones, puesto::INT AS puesto
FROM r WHERE puesto <= 10 ORDER BY puesto, cliente_id
