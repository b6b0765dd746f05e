-- Sales priced more than 50% away from their product group's median price.
WITH t AS (SELECT *, lower(strip_accents(rtrim(producto))) AS k FROM ventas_loaded),
m AS (SELECT k, median(precio_unitario::DOUBLE) AS mediana FROM t GROUP BY k)
SELECT id, producto, precio_unitario, mediana, 100.0 * (precio_unitario::DOUBLE - mediana) / mediana AS desvio_pct
FROM t JOIN m USING (k)
WHERE abs(precio_unitario::DOUBLE - mediana) * 100 > 50 * mediana
ORDER BY id
