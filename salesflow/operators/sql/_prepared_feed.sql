-- Prepared feed rows as a chain of common table expressions (needs a CTE opts(faithful)).
tok AS (
  SELECT row_pos, source_file, CASE WHEN fecha IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE fecha END AS fecha, CASE WHEN producto IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE producto END AS producto, CASE WHEN categoria IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE categoria END AS categoria, CASE WHEN cantidad IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cantidad END AS cantidad,
         CASE WHEN precio_unitario IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE precio_unitario END AS precio_unitario, CASE WHEN total IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total END AS total, CASE WHEN cliente_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cliente_id END AS cliente_id, CASE WHEN region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END AS region, CASE WHEN vendedor IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vendedor END AS vendedor, CASE WHEN notas IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE notas END AS notas
  FROM ventas_raw
),
trimmed AS (
  SELECT row_pos, source_file, fecha AS fecha_text, regexp_replace(CASE WHEN (SELECT faithful FROM opts) THEN coalesce(producto, 'nan') ELSE producto END, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS producto, regexp_replace(CASE WHEN (SELECT faithful FROM opts) THEN coalesce(categoria, 'nan') ELSE categoria END, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS categoria, regexp_replace(CASE WHEN (SELECT faithful FROM opts) THEN coalesce(region, 'nan') ELSE region END, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS region,
         regexp_replace(CASE WHEN (SELECT faithful FROM opts) THEN coalesce(vendedor, 'nan') ELSE vendedor END, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS vendedor, regexp_replace(CASE WHEN (SELECT faithful FROM opts) THEN coalesce(cliente_id, 'nan') ELSE cliente_id END, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cliente_id, cantidad AS cantidad_text, precio_unitario AS precio_text, notas,
         regexp_replace(fecha, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ft
  FROM tok
),
converted AS (
  SELECT row_pos, source_file, fecha_text, producto, categoria, CASE WHEN region IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(region) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(region, i - 1, 1), '\p{L}') THEN upper(substr(region, i, 1)) ELSE lower(substr(region, i, 1)) END), '') END AS region, vendedor, cliente_id, notas,
         CASE
      WHEN regexp_full_match(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?') THEN CASE WHEN coalesce(TRY_CAST(nullif(regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 4), '') AS BIGINT), 0) < 24 AND coalesce(TRY_CAST(nullif(regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 5), '') AS BIGINT), 0) < 60 AND coalesce(TRY_CAST(nullif(regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 6), '') AS BIGINT), 0) < 60 THEN try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 1))::INT, (regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 2))::INT, (regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 3))::INT), '%Y-%m-%d') + to_microseconds((coalesce(TRY_CAST(nullif(regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 4), '') AS BIGINT), 0) * 3600 + coalesce(TRY_CAST(nullif(regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 5), '') AS BIGINT), 0) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 6), '') AS BIGINT), 0)) * 1000000 + CASE WHEN regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 7) = '' THEN 0 ELSE rpad(regexp_extract(ft, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?', 7), 6, '0')::BIGINT END) END
      WHEN regexp_full_match(ft, '(\d{4})/(\d{1,2})/(\d{1,2})') THEN try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{4})/(\d{1,2})/(\d{1,2})', 1))::INT, (regexp_extract(ft, '(\d{4})/(\d{1,2})/(\d{1,2})', 2))::INT, (regexp_extract(ft, '(\d{4})/(\d{1,2})/(\d{1,2})', 3))::INT), '%Y-%m-%d')
      WHEN regexp_full_match(ft, '(\d{4})(\d{2})(\d{2})') THEN try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{4})(\d{2})(\d{2})', 1))::INT, (regexp_extract(ft, '(\d{4})(\d{2})(\d{2})', 2))::INT, (regexp_extract(ft, '(\d{4})(\d{2})(\d{2})', 3))::INT), '%Y-%m-%d')
      WHEN regexp_full_match(ft, '(\d{1,2})/(\d{1,2})/(\d{4})') THEN CASE WHEN (SELECT faithful FROM opts) THEN coalesce(try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 3))::INT, (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 1))::INT, (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 2))::INT), '%Y-%m-%d'), try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 3))::INT, (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 2))::INT, (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 1))::INT), '%Y-%m-%d')) ELSE coalesce(try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 3))::INT, (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 2))::INT, (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 1))::INT), '%Y-%m-%d'), try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 3))::INT, (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 1))::INT, (regexp_extract(ft, '(\d{1,2})/(\d{1,2})/(\d{4})', 2))::INT), '%Y-%m-%d')) END
      WHEN regexp_full_match(ft, '(\d{1,2})-(\d{1,2})-(\d{4})') THEN CASE WHEN (SELECT faithful FROM opts) THEN coalesce(try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 3))::INT, (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 1))::INT, (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 2))::INT), '%Y-%m-%d'), try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 3))::INT, (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 2))::INT, (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 1))::INT), '%Y-%m-%d')) ELSE coalesce(try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 3))::INT, (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 2))::INT, (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 1))::INT), '%Y-%m-%d'), try_strptime(printf('%04d-%02d-%02d', (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 3))::INT, (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 1))::INT, (regexp_extract(ft, '(\d{1,2})-(\d{1,2})-(\d{4})', 2))::INT), '%Y-%m-%d')) END
    END AS fecha_parsed,
         CASE WHEN regexp_full_match(regexp_replace(cantidad_text, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND NOT isinf(TRY_CAST(regexp_replace(cantidad_text, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(cantidad_text, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS cantidad_signed, CASE WHEN regexp_full_match(regexp_replace(precio_text, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND NOT isinf(TRY_CAST(regexp_replace(precio_text, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(precio_text, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS precio_unitario
  FROM trimmed
),
prepared_nofill AS (
  SELECT row_pos, source_file, fecha_text,
         CASE WHEN year(fecha_parsed) BETWEEN 1677 AND 2262 THEN fecha_parsed END AS fecha,
         producto, categoria, abs(cantidad_signed) AS cantidad, cantidad_signed, precio_unitario,
         round_even(abs(cantidad_signed) * precio_unitario * 100, 0) / 100 AS total,
         cliente_id, region, vendedor, notas
  FROM converted
),
prepared AS (
  SELECT * REPLACE (coalesce(vendedor, 'Sin asignar') AS vendedor, coalesce(cliente_id, 'CLI-00000') AS cliente_id),
         fecha IS NOT NULL AND coalesce(cantidad > 0, false) AND coalesce(precio_unitario > 0, false)
           AND coalesce(producto <> '', false) AS valido
  FROM prepared_nofill
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fecha, producto, cantidad, precio_unitario, cliente_id ORDER BY row_pos) AS rn,
         count(*) OVER (PARTITION BY fecha, producto, cantidad, precio_unitario, cliente_id) AS group_rows
  FROM prepared
),
clean AS (
  SELECT row_pos, fecha::DATE AS fecha, producto, categoria, cantidad, precio_unitario, total, cliente_id, region,
         vendedor, notas
  FROM ranked WHERE rn = 1 AND valido
),
fitted AS (
  SELECT *, TRY_CAST(round(TRY_CAST(CAST(cantidad AS VARCHAR) AS DECIMAL(38,18)), 0) AS INTEGER) AS q_int, TRY_CAST(round(TRY_CAST(CAST(precio_unitario AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS p_dec,
         TRY_CAST(round(TRY_CAST(CAST(total AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS t_dec
  FROM clean
),
conformed AS (
  SELECT row_pos, fecha, producto, categoria, q_int AS cantidad, p_dec AS precio_unitario, t_dec AS total,
         cliente_id, region, vendedor
  FROM fitted
  WHERE categoria IS NOT NULL AND region IS NOT NULL AND q_int IS NOT NULL AND p_dec IS NOT NULL
    AND t_dec IS NOT NULL AND coalesce(length(producto) <= 100, true) AND coalesce(length(categoria) <= 50, true)
    AND coalesce(length(cliente_id) <= 20, true) AND coalesce(length(region) <= 50, true)
    AND coalesce(length(vendedor) <= 100, true)
)
