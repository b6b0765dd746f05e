-- Sales profile by ISO day of the week (1 Monday .. 7 Sunday).
WITH g AS (SELECT isodow(fecha) AS dia, count(*) AS n, sum(total) AS s FROM ventas_loaded GROUP BY 1)
SELECT dia::INT AS dia, n::BIGINT AS total_transacciones, s::DECIMAL(22,2) AS total_ventas,
       (((CAST(s * 100 AS HUGEINT) * 20000 + n) // (2 * n))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6))::DECIMAL(16,6) AS ticket_promedio
FROM g ORDER BY dia
