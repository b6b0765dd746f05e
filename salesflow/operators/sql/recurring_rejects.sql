-- Rejected rows (exact JSON text) seen in at least two runs.
SELECT raw_data, count(DISTINCT execution_id)::BIGINT AS ejecuciones, count(*)::BIGINT AS veces,
       min(rejected_at) AS primera, max(rejected_at) AS ultima
FROM ventas_rejected GROUP BY raw_data HAVING count(DISTINCT execution_id) >= 2 ORDER BY veces DESC, raw_data
