-- Duration statistics per stage over distinct COMPLETED rows (nearest-rank percentiles).
WITH d AS (
  SELECT DISTINCT execution_id, stage, status, records_processed, records_rejected, error_message, started_at,
         completed_at, duration_seconds
  FROM etl_log WHERE status = 'COMPLETED' AND duration_seconds IS NOT NULL
)
SELECT stage, count(*)::BIGINT AS ejecuciones, avg(duration_seconds::DOUBLE) AS duracion_media,
       quantile_disc(duration_seconds, 0.5)::DECIMAL(10,3) AS duracion_p50,
       quantile_disc(duration_seconds, 0.95)::DECIMAL(10,3) AS duracion_p95,
       max(duration_seconds)::DECIMAL(10,3) AS duracion_max
FROM d GROUP BY stage ORDER BY stage
