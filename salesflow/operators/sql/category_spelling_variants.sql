-- Category groups stored under at least two spellings.
WITH s AS (SELECT categoria, count(*) AS n FROM ventas_loaded GROUP BY categoria)
SELECT min(categoria) AS categoria, list_sort(list(categoria)) AS variantes, sum(n)::BIGINT AS filas
FROM s GROUP BY lower(strip_accents(rtrim(categoria))) HAVING count(*) >= 2 ORDER BY 1
