-- Monthly sales and revenue, newest month first.
WITH g AS (
  SELECT year(fecha) AS anio, month(fecha) AS mes, count(*) AS n, sum(total) AS s
  FROM ventas_loaded GROUP BY 1, 2
)
SELECT anio::INT AS anio, mes::INT AS mes, strftime(make_date(anio, mes, 1), '%Y-%m') AS periodo,
       n::BIGINT AS total_transacciones, s::DECIMAL(22,2) AS total_ventas,
       (((CAST(s * 100 AS HUGEINT) * 20000 + n) // (2 * n))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6))::DECIMAL(16,6) AS ticket_promedio
FROM g ORDER BY anio DESC, mes DESC
