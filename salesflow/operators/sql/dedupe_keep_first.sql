-- One row per group of repeated sales: the kept position and copies removed.
WITH opts AS (SELECT false AS faithful),
{prepared_feed}SELECT row_pos, (group_rows - 1)::BIGINT AS removed FROM ranked WHERE rn = 1 ORDER BY row_pos
