-- Rejected rows per rule over the whole feed, a repeated bad row counted once.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, codes AS (
  SELECT unnest(string_split(concat_ws(', ',
    CASE WHEN fecha IS NULL THEN 'fecha_nula' END,
    CASE WHEN coalesce(cantidad <= 0, true) THEN 'cantidad_invalida' END,
    CASE WHEN coalesce(precio_unitario <= 0, true) THEN 'precio_invalido' END,
    CASE WHEN coalesce(producto = '', true) THEN 'producto_vacio' END), ', ')) AS codigo
  FROM ranked WHERE rn = 1 AND NOT valido
)
SELECT codigo, count(*)::BIGINT AS filas FROM codes GROUP BY codigo ORDER BY codigo
