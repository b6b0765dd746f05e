-- Clean values longer than the sales table's text limits.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, limits AS (
  SELECT * FROM (VALUES ('producto', 100), ('categoria', 50), ('cliente_id', 20), ('region', 50), ('vendedor', 100))
  AS l(columna, limite)
), cells AS (
  SELECT row_pos, 'producto' AS columna, producto AS v FROM clean UNION ALL
  SELECT row_pos, 'categoria', categoria FROM clean UNION ALL
  SELECT row_pos, 'cliente_id', cliente_id FROM clean UNION ALL
  SELECT row_pos, 'region', region FROM clean UNION ALL
  SELECT row_pos, 'vendedor', vendedor FROM clean
)
SELECT row_pos, columna, length(v)::INT AS longitud, limite::INT AS limite
FROM cells JOIN limits USING (columna) WHERE length(v) > limite ORDER BY row_pos, columna
