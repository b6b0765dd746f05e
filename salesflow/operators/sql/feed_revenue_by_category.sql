-- Category revenue straight from the raw feed through cleaning and conforming.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, g AS (
  SELECT min(categoria) AS categoria, count(*) AS n, sum(cantidad) AS u, sum(total) AS s, min(fecha) AS d0,
         max(fecha) AS d1
  FROM conformed GROUP BY lower(strip_accents(rtrim(categoria)))
)
SELECT categoria, n::BIGINT AS total_transacciones, u::BIGINT AS unidades_vendidas, s::DECIMAL(22,2) AS total_ventas,
       (((CAST(s * 100 AS HUGEINT) * 20000 + n) // (2 * n))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6))::DECIMAL(16,6) AS ticket_promedio,
       d0 AS primera_venta, d1 AS ultima_venta
FROM g ORDER BY total_ventas DESC
