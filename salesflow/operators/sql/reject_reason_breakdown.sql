-- How often each rejection code fired, in how many runs, and alone.
WITH c AS (
  SELECT execution_id, string_split(rejection_reason, ', ') AS codes FROM ventas_rejected
), e AS (SELECT execution_id, len(codes) AS n, unnest(codes) AS codigo FROM c)
SELECT codigo, count(*)::BIGINT AS filas, count(DISTINCT execution_id)::BIGINT AS ejecuciones,
       count(*) FILTER (WHERE n = 1)::BIGINT AS solo
FROM e GROUP BY codigo ORDER BY filas DESC, codigo
