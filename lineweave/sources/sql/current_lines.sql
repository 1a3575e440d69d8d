-- Current lines of all six line tables: latest non-null delivery per line.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
)
SELECT source, dataset_id, line_no,
       arg_max(value, loaded_at) FILTER (WHERE value IS NOT NULL) AS value,
       max(loaded_at) FILTER (WHERE value IS NOT NULL) AS loaded_at,
       count(*)::BIGINT AS deliveries
FROM raw
GROUP BY source, dataset_id, line_no
HAVING count(value) > 0
