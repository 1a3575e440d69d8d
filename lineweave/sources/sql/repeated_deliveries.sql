-- Input rows loaded more than once.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
)
SELECT source, dataset_id, line_no, loaded_at, count(*)::BIGINT AS copies, bool_or(value IS NOT NULL) AS has_value
FROM raw
GROUP BY source, dataset_id, line_no, loaded_at
HAVING count(*) >= 2
