-- Monthly revenue of on-time clean rows and the count of late ones (over 30 days before their file's day).
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, dated AS (
  SELECT fecha::DATE AS fecha, total,
         date_diff('day', fecha::DATE, try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE) > 30
           AS late
  FROM ranked WHERE rn = 1 AND valido
)
SELECT year(fecha)::INT AS anio, month(fecha)::INT AS mes,
       count(*) FILTER (WHERE NOT coalesce(late, false))::BIGINT AS total_transacciones,
       coalesce(sum(total) FILTER (WHERE NOT coalesce(late, false)), 0)::DOUBLE AS total_ventas,
       count(*) FILTER (WHERE coalesce(late, false))::BIGINT AS tardias
FROM dated GROUP BY 1, 2 ORDER BY 1, 2
