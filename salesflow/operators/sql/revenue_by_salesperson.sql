-- Salesperson groups ranked by revenue, with distinct customers.
WITH g AS (
  SELECT min(vendedor) AS vendedor, count(*) AS n, sum(total) AS t,
         count(DISTINCT lower(strip_accents(rtrim(cliente_id)))) AS c
  FROM ventas_loaded GROUP BY lower(strip_accents(rtrim(vendedor)))
)
SELECT vendedor, n::BIGINT AS total_transacciones, t::DECIMAL(22,2) AS total_ventas, c::BIGINT AS clientes_unicos,
       (rank() OVER (ORDER BY t DESC))::INT AS puesto
FROM g ORDER BY puesto, vendedor
