-- Clean rows fitted to the sales table's types, null rules and lengths.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT * FROM conformed ORDER BY row_pos
