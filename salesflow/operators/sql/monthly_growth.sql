-- Month-over-month revenue change; a month without sales is not bridged.
WITH m AS (SELECT year(fecha) AS anio, month(fecha) AS mes, sum(total) AS t FROM ventas_loaded GROUP BY 1, 2)
SELECT m.anio::INT AS anio, m.mes::INT AS mes, m.t::DECIMAL(22,2) AS total_ventas,
       p.t::DECIMAL(22,2) AS mes_anterior,
       CASE WHEN p.t IS NULL OR p.t = 0 THEN NULL ELSE 100.0 * (m.t - p.t)::DOUBLE / p.t::DOUBLE END AS crecimiento_pct
FROM m LEFT JOIN m AS p ON p.anio * 12 + p.mes = m.anio * 12 + m.mes - 1
ORDER BY 1, 2
