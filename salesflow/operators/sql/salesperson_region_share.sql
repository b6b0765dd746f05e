-- Each salesperson group's revenue per region group and its share of the region.
WITH g AS (
  SELECT lower(strip_accents(rtrim(region))) AS rk, min(min(region)) OVER (PARTITION BY lower(strip_accents(rtrim(region)))) AS region,
         min(min(vendedor)) OVER (PARTITION BY lower(strip_accents(rtrim(vendedor)))) AS vendedor,
         count(*) AS n, sum(total) AS t
  FROM ventas_loaded GROUP BY 1, lower(strip_accents(rtrim(vendedor)))
)
SELECT region, vendedor, n::BIGINT AS total_transacciones, t::DECIMAL(22,2) AS total_ventas,
       CASE WHEN sum(t) OVER (PARTITION BY rk) = 0 THEN NULL
            ELSE 100.0 * t::DOUBLE / (sum(t) OVER (PARTITION BY rk))::DOUBLE END AS participacion
FROM g ORDER BY 1, 2
