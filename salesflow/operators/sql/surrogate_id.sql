-- Gap-free ids in feed order for the rows to be loaded.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, row_number() OVER (ORDER BY row_pos)::BIGINT AS id FROM conformed ORDER BY row_pos
