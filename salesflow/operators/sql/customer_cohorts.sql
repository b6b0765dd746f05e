-- Distinct active customers per first-purchase cohort and month offset.
WITH f AS (
  SELECT cliente_id, date_trunc('month', min(fecha))::DATE AS cohorte
  FROM ventas_loaded WHERE cliente_id IS NOT NULL GROUP BY 1
), a AS (
  SELECT DISTINCT cliente_id, date_trunc('month', fecha)::DATE AS m FROM ventas_loaded WHERE cliente_id IS NOT NULL
)
SELECT cohorte, ((year(m) * 12 + month(m)) - (year(cohorte) * 12 + month(cohorte)))::INT AS meses,
       count(*)::BIGINT AS clientes
FROM a JOIN f USING (cliente_id) GROUP BY 1, 2 ORDER BY 1, 2
