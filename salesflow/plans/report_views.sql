-- Report views over the current sales table ({base} is the base view name).
-- Text keys group under a collation that ignores case, accents and trailing
-- spaces, and each group is labelled by its smallest spelling. Rows are first
-- aggregated on the exact spelling (hash aggregate, combined map-side).

CREATE OR REPLACE TEMPORARY VIEW v_ventas_por_categoria AS
WITH pre AS (
  SELECT categoria, count(*) AS n, sum(cantidad) AS u, sum(total) AS s, min(fecha) AS d0, max(fecha) AS d1
  FROM {base} GROUP BY categoria
)
SELECT min(categoria) AS categoria,
       CAST(sum(n) AS BIGINT) AS total_transacciones,
       CAST(sum(u) AS BIGINT) AS unidades_vendidas,
       CAST(sum(s) AS DECIMAL(22,2)) AS total_ventas,
       CAST(round(sum(s) / sum(n), 6) AS DECIMAL(16,6)) AS ticket_promedio,
       min(d0) AS primera_venta,
       max(d1) AS ultima_venta
FROM pre
GROUP BY collate(categoria, 'UNICODE_CI_AI_RTRIM')
ORDER BY total_ventas DESC;

CREATE OR REPLACE TEMPORARY VIEW v_ventas_por_region AS
WITH pre AS (
  SELECT region, cliente_id, count(*) AS n, sum(cantidad) AS u, sum(total) AS s
  FROM {base} GROUP BY region, cliente_id
)
SELECT min(region) AS region,
       CAST(sum(n) AS BIGINT) AS total_transacciones,
       CAST(sum(u) AS BIGINT) AS unidades_vendidas,
       CAST(sum(s) AS DECIMAL(22,2)) AS total_ventas,
       CAST(round(sum(s) / sum(n), 6) AS DECIMAL(16,6)) AS ticket_promedio,
       count(DISTINCT collate(cliente_id, 'UNICODE_CI_AI_RTRIM')) AS clientes_unicos
FROM pre
GROUP BY collate(region, 'UNICODE_CI_AI_RTRIM')
ORDER BY total_ventas DESC;

CREATE OR REPLACE TEMPORARY VIEW v_ventas_mensuales AS
SELECT CAST(year(fecha) AS INT) AS anio,
       CAST(month(fecha) AS INT) AS mes,
       date_format(fecha, 'yyyy-MM') AS periodo,
       count(*) AS total_transacciones,
       CAST(sum(total) AS DECIMAL(22,2)) AS total_ventas,
       CAST(avg(total) AS DECIMAL(16,6)) AS ticket_promedio
FROM {base}
GROUP BY year(fecha), month(fecha), date_format(fecha, 'yyyy-MM')
ORDER BY anio DESC, mes DESC
