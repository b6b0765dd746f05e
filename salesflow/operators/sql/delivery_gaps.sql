-- Runs of days without a file of a store, between its first and its last one.
WITH f AS (
  SELECT DISTINCT regexp_extract(source_file, '_(t\d{4})\.csv$', 1) AS tienda, try_strptime(regexp_extract(source_file, '^ventas_(\d{8})_', 1), '%Y%m%d')::DATE AS dia
  FROM ventas_raw WHERE regexp_full_match(source_file, 'ventas_\d{8}_t\d{4}\.csv')
), days AS (SELECT tienda, unnest(generate_series(min(dia), max(dia), INTERVAL 1 DAY))::DATE AS dia FROM f WHERE dia IS NOT NULL GROUP BY tienda),
missing AS (SELECT tienda, dia, dia - row_number() OVER (PARTITION BY tienda ORDER BY dia)::INT AS run FROM days ANTI JOIN f USING (tienda, dia))
SELECT tienda, min(dia) AS desde, max(dia) AS hasta, count(*)::INT AS dias FROM missing GROUP BY tienda, run ORDER BY 1, 2
