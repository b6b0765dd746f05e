-- Table revenue against the summed revenue of the category, region and monthly reports.
WITH t AS (SELECT sum(total) AS v FROM ventas_loaded),
c AS (SELECT sum(s) AS v FROM (SELECT sum(total) AS s FROM ventas_loaded GROUP BY lower(strip_accents(rtrim(categoria))))),
r AS (SELECT sum(s) AS v FROM (SELECT sum(total) AS s FROM ventas_loaded GROUP BY lower(strip_accents(rtrim(region))))),
m AS (SELECT sum(s) AS v FROM (SELECT sum(total) AS s FROM ventas_loaded GROUP BY year(fecha), month(fecha)))
SELECT t.v::DECIMAL(38,2) AS ventas_tabla, c.v::DECIMAL(38,2) AS por_categoria, r.v::DECIMAL(38,2) AS por_region,
       m.v::DECIMAL(38,2) AS por_mes, (t.v = c.v AND t.v = r.v AND t.v = m.v) AS cuadra
FROM t, c, r, m
