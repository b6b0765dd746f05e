-- Pairs of products in the same customer's purchases of one day, with their lift.
WITH r AS (
  SELECT lower(strip_accents(rtrim(cliente_id))) AS c, fecha, lower(strip_accents(rtrim(producto))) AS p, producto FROM ventas_loaded
  WHERE cliente_id NOT IN ('CLI-00000', 'nan') AND producto <> 'nan'
), l AS (SELECT p, min(producto) AS label FROM r GROUP BY p), b AS (SELECT DISTINCT c, fecha, label FROM r JOIN l USING (p)),
n AS (SELECT label, count(*) AS k FROM b GROUP BY label),
pairs AS (SELECT x.label AS a, y.label AS b, count(*) AS k FROM b x JOIN b y ON x.c = y.c AND x.fecha = y.fecha AND x.label < y.label GROUP BY 1, 2)
SELECT a AS producto_a, b AS producto_b, pairs.k::BIGINT AS cestas, na.k::BIGINT AS cestas_a, nb.k::BIGINT AS cestas_b,
       pairs.k::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT c, fecha FROM b)) / (na.k * nb.k) AS lift
FROM pairs JOIN n na ON na.label = a JOIN n nb ON nb.label = b ORDER BY 1, 2
