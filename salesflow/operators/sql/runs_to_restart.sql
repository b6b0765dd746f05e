-- Runs without a COMPLETED LOAD row.
WITH d AS (
  SELECT execution_id, stage, status, records_processed, records_rejected, error_message, started_at,
         completed_at, duration_seconds, max(id) AS last_id
  FROM etl_log GROUP BY ALL
)
SELECT execution_id, arg_max(stage, last_id) AS ultima_etapa,
       CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0 THEN 'FAILED' ELSE 'STOPPED' END AS estado,
       greatest(max(started_at), max(completed_at)) AS ultimo_evento
FROM d GROUP BY execution_id
HAVING count(*) FILTER (WHERE stage = 'LOAD' AND status = 'COMPLETED') = 0
ORDER BY execution_id
