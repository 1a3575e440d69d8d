-- Lines that only ever arrived as null copies.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
)
SELECT source, dataset_id, line_no, count(*)::BIGINT AS null_rows, max(loaded_at) AS last_loaded_at
FROM raw
GROUP BY source, dataset_id, line_no
HAVING count(value) = 0
