-- Lines that only arrived as null, with the nearest current lines around them.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
),
lines AS (
    SELECT source, dataset_id, line_no, arg_max(value, loaded_at) FILTER (WHERE value IS NOT NULL) AS value
    FROM raw GROUP BY source, dataset_id, line_no
),
cur AS (SELECT * FROM lines WHERE value IS NOT NULL),
lost AS (SELECT * FROM lines WHERE value IS NULL)
SELECT l.source, l.dataset_id, l.line_no, p.line_no AS previous_line, p.value AS previous_value,
       n.line_no AS next_line, n.value AS next_value
FROM lost l
ASOF LEFT JOIN cur p ON l.source = p.source AND l.dataset_id = p.dataset_id AND l.line_no > p.line_no
ASOF LEFT JOIN cur n ON l.source = n.source AND l.dataset_id = n.dataset_id AND l.line_no < n.line_no
