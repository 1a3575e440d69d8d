-- Profile of each file's current lines.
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
)
SELECT source, dataset_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE value = '')::BIGINT AS blank_lines,
       max(length(value))::BIGINT AS max_chars,
       sum(length(value))::BIGINT AS total_chars,
       count(*) FILTER (WHERE regexp_matches(value, '[^\x00-\x7F]'))::BIGINT AS non_ascii_lines
FROM cur GROUP BY source, dataset_id
