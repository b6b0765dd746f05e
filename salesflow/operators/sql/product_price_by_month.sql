-- Price range and mean per product group and month.
WITH g AS (
  SELECT min(min(producto)) OVER (PARTITION BY lower(strip_accents(rtrim(producto)))) AS producto, year(fecha) AS anio, month(fecha) AS mes, count(*) AS n,
         min(precio_unitario) AS lo, max(precio_unitario) AS hi, sum(precio_unitario) AS s
  FROM ventas_loaded GROUP BY lower(strip_accents(rtrim(producto))), year(fecha), month(fecha)
)
SELECT producto, anio::INT AS anio, mes::INT AS mes, n::BIGINT AS filas,
       lo::DECIMAL(10,2) AS precio_min, hi::DECIMAL(10,2) AS precio_max,
       (((CAST(s * 100 AS HUGEINT) * 20000 + n) // (2 * n))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6))::DECIMAL(14,6) AS precio_medio
FROM g ORDER BY 1, 2, 3
