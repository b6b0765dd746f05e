-- Groups of log rows equal in every column but id.
SELECT execution_id, stage, status, started_at, count(*)::BIGINT AS copias, list_sort(list(id)) AS ids
FROM etl_log
GROUP BY execution_id, stage, status, records_processed, records_rejected, error_message, started_at,
         completed_at, duration_seconds
HAVING count(*) >= 2 ORDER BY execution_id, started_at
