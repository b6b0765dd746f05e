-- Rejection rate per run with a COMPLETED TRANSFORM row, and its stored rejects.
WITH d AS (
  SELECT DISTINCT execution_id, stage, status, records_processed, records_rejected, error_message, started_at,
         completed_at, duration_seconds
  FROM etl_log
), runs AS (
  SELECT execution_id,
         max(records_processed) FILTER (WHERE stage = 'EXTRACT' AND status = 'COMPLETED') AS registros,
         max(records_rejected) FILTER (WHERE stage = 'TRANSFORM' AND status = 'COMPLETED') AS rechazados
  FROM d GROUP BY execution_id
  HAVING count(*) FILTER (WHERE stage = 'TRANSFORM' AND status = 'COMPLETED') > 0
), stored AS (SELECT execution_id, count(*) AS n FROM ventas_rejected GROUP BY 1)
SELECT runs.execution_id, registros::INT AS registros, rechazados::INT AS rechazados,
       CASE WHEN registros IS NULL OR registros = 0 THEN NULL ELSE rechazados * 100.0 / registros END AS tasa,
       coalesce(stored.n, 0)::BIGINT AS guardados
FROM runs LEFT JOIN stored USING (execution_id) ORDER BY 1
