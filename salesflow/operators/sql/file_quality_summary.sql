-- Per delivered file: duplicates, rejects and clean rows.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT source_file, count(*)::BIGINT AS filas, count(*) FILTER (WHERE rn > 1)::BIGINT AS duplicadas,
       count(*) FILTER (WHERE rn = 1 AND NOT valido)::BIGINT AS rechazadas,
       count(*) FILTER (WHERE rn = 1 AND valido)::BIGINT AS limpias,
       100.0 * count(*) FILTER (WHERE rn = 1 AND NOT valido) / count(*) AS tasa_rechazo
FROM ranked GROUP BY source_file ORDER BY source_file
