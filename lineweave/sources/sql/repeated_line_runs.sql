-- Stretches of consecutive lines with the same text, blank lines aside.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
),
cur AS (
    SELECT source, dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM raw WHERE value IS NOT NULL GROUP BY source, dataset_id, line_no
),
placed AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY source, dataset_id, value ORDER BY line_no) AS run
    FROM cur WHERE value <> ''
)
SELECT source, dataset_id, min(line_no) AS first_line, max(line_no) AS last_line, count(*)::BIGINT AS lines, value
FROM placed GROUP BY source, dataset_id, value, run HAVING count(*) > 1
