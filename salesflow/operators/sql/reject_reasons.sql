-- Invalid prepared rows with the rules they break.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, concat_ws(', ',
    CASE WHEN fecha IS NULL THEN 'fecha_nula' END,
    CASE WHEN coalesce(cantidad <= 0, true) THEN 'cantidad_invalida' END,
    CASE WHEN coalesce(precio_unitario <= 0, true) THEN 'precio_invalido' END,
    CASE WHEN coalesce(producto = '', true) THEN 'producto_vacio' END) AS rejection_reason
FROM prepared WHERE NOT valido ORDER BY row_pos
