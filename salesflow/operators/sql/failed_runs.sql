-- Every distinct FAILED log row.
SELECT DISTINCT execution_id, stage, error_message, started_at, completed_at, duration_seconds
FROM etl_log WHERE status = 'FAILED' ORDER BY started_at, execution_id
