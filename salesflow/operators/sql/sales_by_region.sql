-- Revenue and distinct customers per region group.
WITH g AS (
  SELECT lower(strip_accents(rtrim(region))) AS k, min(region) AS region,
         count(*) AS n, sum(cantidad) AS u, sum(total) AS s,
         count(DISTINCT lower(strip_accents(rtrim(cliente_id)))) AS c
  FROM ventas_loaded GROUP BY 1
)
SELECT region, n::BIGINT AS total_transacciones, u::BIGINT AS unidades_vendidas, s::DECIMAL(22,2) AS total_ventas,
       (((CAST(s * 100 AS HUGEINT) * 20000 + n) // (2 * n))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6))::DECIMAL(16,6) AS ticket_promedio,
       c::BIGINT AS clientes_unicos
FROM g ORDER BY total_ventas DESC
