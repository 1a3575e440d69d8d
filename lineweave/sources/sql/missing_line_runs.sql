-- Stretches of line numbers without a current line, up to each file's last delivered number.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
),
marks AS (
    SELECT DISTINCT source, dataset_id, line_no FROM raw WHERE value IS NOT NULL
    UNION ALL SELECT source, dataset_id, max(line_no) + 1 FROM raw GROUP BY source, dataset_id
),
gaps AS (
    SELECT *, coalesce(lag(line_no) OVER (PARTITION BY source, dataset_id ORDER BY line_no), 0) AS before FROM marks
)
SELECT source, dataset_id, before + 1 AS first_line, line_no - 1 AS last_line, line_no - 1 - before AS lines
FROM gaps WHERE line_no - before > 1
