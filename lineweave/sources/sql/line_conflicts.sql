-- Lines whose non-null deliveries disagree.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
)
SELECT source, dataset_id, line_no,
       count(DISTINCT value)::BIGINT AS versions,
       arg_min(value, loaded_at) AS first_value,
       arg_max(value, loaded_at) AS current_value,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM raw
WHERE value IS NOT NULL
GROUP BY source, dataset_id, line_no
HAVING count(DISTINCT value) >= 2
