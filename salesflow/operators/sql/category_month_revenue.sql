-- Revenue per category group and month.
SELECT min(min(categoria)) OVER (PARTITION BY lower(strip_accents(rtrim(categoria)))) AS categoria, year(fecha)::INT AS anio, month(fecha)::INT AS mes,
       count(*)::BIGINT AS total_transacciones, sum(cantidad)::BIGINT AS unidades_vendidas,
       sum(total)::DECIMAL(22,2) AS total_ventas
FROM ventas_loaded GROUP BY lower(strip_accents(rtrim(categoria))), year(fecha), month(fecha)
ORDER BY 1, 2, 3
