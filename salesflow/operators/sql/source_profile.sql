-- Rows, non-null values and the narrowest supported type of each feed column.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, cells AS (
  SELECT 'fecha' AS columna, fecha AS v FROM tok UNION ALL
  SELECT 'producto' AS columna, producto AS v FROM tok UNION ALL
  SELECT 'categoria' AS columna, categoria AS v FROM tok UNION ALL
  SELECT 'cantidad' AS columna, cantidad AS v FROM tok UNION ALL
  SELECT 'precio_unitario' AS columna, precio_unitario AS v FROM tok UNION ALL
  SELECT 'total' AS columna, total AS v FROM tok UNION ALL
  SELECT 'cliente_id' AS columna, cliente_id AS v FROM tok UNION ALL
  SELECT 'region' AS columna, region AS v FROM tok UNION ALL
  SELECT 'vendedor' AS columna, vendedor AS v FROM tok UNION ALL
  SELECT 'notas' AS columna, notas AS v FROM tok
), stats AS (
  SELECT columna, count(*) AS filas, count(v) AS no_nulos,
         count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(regexp_replace(v, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?\d+')) AS not_int,
         count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(regexp_replace(v, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS not_num
  FROM cells GROUP BY columna
)
SELECT columna, filas::BIGINT AS filas, no_nulos::BIGINT AS no_nulos,
       CASE WHEN no_nulos > 0 AND not_int = 0 THEN 'bigint' WHEN not_num = 0 THEN 'double' ELSE 'string' END AS tipo
FROM stats ORDER BY columna
