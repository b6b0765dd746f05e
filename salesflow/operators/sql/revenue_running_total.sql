-- Monthly revenue with its year-to-date running total.
WITH m AS (SELECT year(fecha) AS anio, month(fecha) AS mes, sum(total) AS t FROM ventas_loaded GROUP BY 1, 2)
SELECT anio::INT AS anio, mes::INT AS mes, t::DECIMAL(22,2) AS total_ventas,
       (sum(t) OVER (PARTITION BY anio ORDER BY mes))::DECIMAL(32,2) AS acumulado_anio
FROM m ORDER BY 1, 2
