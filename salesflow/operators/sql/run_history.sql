-- One line per run over the log with copies written twice counted once.
WITH d AS (
  SELECT execution_id, stage, status, records_processed, records_rejected, error_message, started_at,
         completed_at, duration_seconds, max(id) AS last_id
  FROM etl_log GROUP BY ALL
)
SELECT execution_id, min(started_at) AS inicio, max(completed_at) AS fin,
       CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0 THEN 'FAILED'
            WHEN count(*) FILTER (WHERE stage = 'LOAD' AND status = 'COMPLETED') > 0 THEN 'COMPLETED'
            ELSE 'STOPPED' END AS estado,
       arg_max(stage, last_id) AS ultima_etapa,
       max(records_processed) FILTER (WHERE stage = 'EXTRACT' AND status = 'COMPLETED')::INT AS entrada,
       max(records_rejected) FILTER (WHERE stage = 'TRANSFORM' AND status = 'COMPLETED')::INT AS rechazados,
       max(records_processed) FILTER (WHERE stage = 'LOAD' AND status = 'COMPLETED')::INT AS cargados,
       sum(duration_seconds)::DECIMAL(20,3) AS duracion
FROM d GROUP BY execution_id ORDER BY inicio, execution_id
