-- Feed rows dated more than 7 days before their file's day.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}, dated AS (
  SELECT row_pos, source_file, fecha::DATE AS fecha,
         try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS file_day
  FROM prepared_nofill
)
SELECT row_pos, source_file, fecha, date_diff('day', fecha, file_day)::INT AS retraso
FROM dated WHERE date_diff('day', fecha, file_day) > 7 ORDER BY row_pos
