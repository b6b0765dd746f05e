-- Sales count and revenue per sale day.
SELECT fecha, count(*)::BIGINT AS total_transacciones, sum(cantidad)::BIGINT AS unidades_vendidas,
       sum(total)::DECIMAL(22,2) AS total_ventas
FROM ventas_loaded GROUP BY fecha ORDER BY fecha
