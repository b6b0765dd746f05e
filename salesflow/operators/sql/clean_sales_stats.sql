-- The cleaning job's counters over the whole feed.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, changed AS (
  SELECT count(*) FILTER (WHERE t.producto IS NOT NULL AND t.producto <> c.producto)
       + count(*) FILTER (WHERE t.categoria IS NOT NULL AND t.categoria <> c.categoria)
       + count(*) FILTER (WHERE t.region IS NOT NULL AND t.region <> c.region)
       + count(*) FILTER (WHERE t.vendedor IS NOT NULL AND t.vendedor <> c.vendedor)
       + count(*) FILTER (WHERE t.cliente_id IS NOT NULL AND t.cliente_id <> c.cliente_id) AS strings_cleaned
  FROM tok t JOIN converted c USING (row_pos)
), per_row AS (
  SELECT count(*) AS original_count,
         count(*) FILTER (WHERE fecha_text IS NOT NULL AND fecha IS NULL) AS dates_fixed,
         count(*) FILTER (WHERE cantidad_signed < 0) AS negatives_fixed,
         sum((fecha IS NULL)::INT + (producto IS NULL)::INT + (categoria IS NULL)::INT + (cantidad IS NULL)::INT
             + (precio_unitario IS NULL)::INT + (total IS NULL)::INT + (cliente_id IS NULL)::INT
             + (region IS NULL)::INT + (vendedor IS NULL)::INT + (notas IS NULL)::INT) AS nulls_fixed
  FROM prepared_nofill
), kept AS (
  SELECT count(*) FILTER (WHERE rn > 1) AS duplicates_removed,
         count(*) FILTER (WHERE rn = 1 AND NOT valido) AS rejected,
         count(*) FILTER (WHERE rn = 1 AND valido) AS final_count
  FROM ranked
)
SELECT original_count::BIGINT AS original_count, strings_cleaned::BIGINT AS strings_cleaned,
       dates_fixed::BIGINT AS dates_fixed, negatives_fixed::BIGINT AS negatives_fixed,
       nulls_fixed::BIGINT AS nulls_fixed, duplicates_removed::BIGINT AS duplicates_removed,
       rejected::BIGINT AS rejected, final_count::BIGINT AS final_count,
       rejected / original_count * 100.0 AS rejection_rate
FROM per_row, changed, kept
