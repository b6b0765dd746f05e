-- Units and revenue per product group.
SELECT min(producto) AS producto, count(*)::BIGINT AS total_transacciones, sum(cantidad)::BIGINT AS unidades_vendidas,
       sum(total)::DECIMAL(22,2) AS total_ventas
FROM ventas_loaded GROUP BY lower(strip_accents(rtrim(producto))) ORDER BY total_ventas DESC
