-- Missing line numbers per file of current lines.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
),
cur AS (SELECT DISTINCT source, dataset_id, line_no FROM raw WHERE value IS NOT NULL)
SELECT source, dataset_id, min(line_no) AS first_line, max(line_no) AS last_line, count(*)::BIGINT AS lines,
       (max(line_no) - min(line_no) + 1 - count(*))::BIGINT AS missing
FROM cur GROUP BY source, dataset_id
