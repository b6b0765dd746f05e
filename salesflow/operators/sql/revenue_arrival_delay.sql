-- Revenue of each sale month by how many months later its file came.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, g AS (
  SELECT year(fecha)::INT AS anio, month(fecha)::INT AS mes,
         ((year(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE) - year(fecha)) * 12 + month(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE) - month(fecha))::INT AS meses, count(*)::BIGINT AS n, sum(total) AS t
  FROM ranked WHERE rn = 1 AND valido AND try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE IS NOT NULL GROUP BY 1, 2, 3
)
SELECT anio, mes, meses, n AS total_transacciones, t AS total_ventas,
       CASE WHEN sum(t) OVER (PARTITION BY anio, mes) <> 0
            THEN 100 * sum(t) OVER (PARTITION BY anio, mes ORDER BY meses) / sum(t) OVER (PARTITION BY anio, mes) END AS llegado_pct
FROM g ORDER BY 1, 2, 3
