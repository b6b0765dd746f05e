-- Null cells per column after conversion and before fill-in.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, counts AS (
  SELECT count(*) FILTER (WHERE fecha IS NULL) AS fecha, count(*) FILTER (WHERE producto IS NULL) AS producto,
         count(*) FILTER (WHERE categoria IS NULL) AS categoria, count(*) FILTER (WHERE cantidad IS NULL) AS cantidad,
         count(*) FILTER (WHERE precio_unitario IS NULL) AS precio_unitario, count(*) FILTER (WHERE total IS NULL) AS total,
         count(*) FILTER (WHERE cliente_id IS NULL) AS cliente_id, count(*) FILTER (WHERE region IS NULL) AS region,
         count(*) FILTER (WHERE vendedor IS NULL) AS vendedor, count(*) FILTER (WHERE notas IS NULL) AS notas
  FROM prepared_nofill
)
SELECT columna, nulos::BIGINT AS nulos FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME columna VALUE nulos)
WHERE nulos > 0 ORDER BY columna
