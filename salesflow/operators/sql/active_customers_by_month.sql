-- Distinct buying customers per month and how many bought for the first time.
WITH f AS (
  SELECT cliente_id, date_trunc('month', min(fecha))::DATE AS first_m
  FROM ventas_loaded WHERE cliente_id IS NOT NULL GROUP BY 1
), a AS (
  SELECT DISTINCT cliente_id, date_trunc('month', fecha)::DATE AS m FROM ventas_loaded WHERE cliente_id IS NOT NULL
)
SELECT year(m)::INT AS anio, month(m)::INT AS mes, count(*)::BIGINT AS clientes,
       count(*) FILTER (WHERE m = first_m)::BIGINT AS nuevos
FROM a JOIN f USING (cliente_id) GROUP BY 1, 2 ORDER BY 1, 2
