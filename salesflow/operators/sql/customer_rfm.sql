-- Recency (to the day after the latest sale), frequency and monetary value per customer.
WITH ref AS (SELECT max(fecha) + INTERVAL 1 DAY AS as_of FROM ventas_loaded)
SELECT cliente_id, max(fecha) AS ultima_compra,
       date_diff('day', max(fecha), (SELECT as_of FROM ref)::DATE)::INT AS dias_desde,
       count(*)::BIGINT AS compras, sum(total)::DECIMAL(22,2) AS monto
FROM ventas_loaded WHERE cliente_id IS NOT NULL GROUP BY cliente_id ORDER BY cliente_id
