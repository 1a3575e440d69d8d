-- Delivery profile per file.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
),
distinct_rows AS (
    SELECT source, dataset_id, count(*) AS n
    FROM (SELECT DISTINCT source, dataset_id, line_no, loaded_at FROM raw) t
    GROUP BY source, dataset_id
),
superseded AS (
    SELECT source, dataset_id, count(*) AS n
    FROM (SELECT source, dataset_id, line_no FROM raw WHERE value IS NOT NULL
          GROUP BY source, dataset_id, line_no HAVING count(DISTINCT loaded_at) >= 2) t
    GROUP BY source, dataset_id
)
SELECT r.source, r.dataset_id,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_rows,
       (count(*) - any_value(d.n))::BIGINT AS repeated_rows,
       coalesce(any_value(s.n), 0)::BIGINT AS superseded_lines,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM raw r
JOIN distinct_rows d USING (source, dataset_id)
LEFT JOIN superseded s USING (source, dataset_id)
GROUP BY r.source, r.dataset_id
