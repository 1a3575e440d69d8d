-- Delays of lines and corrections since each file's first delivery, per month.
WITH raw AS (
    SELECT 'token_lines' AS source, * FROM token_lines
    UNION ALL SELECT 'game_lines', * FROM game_lines
    UNION ALL SELECT 'grid_rows', * FROM grid_rows
    UNION ALL SELECT 'card_lines', * FROM card_lines
    UNION ALL SELECT 'almanac_lines', * FROM almanac_lines
    UNION ALL SELECT 'race_lines', * FROM race_lines
),
starts AS (SELECT source, dataset_id, min(loaded_at) AS start FROM raw GROUP BY source, dataset_id),
versions AS (SELECT DISTINCT source, dataset_id, line_no, value, loaded_at FROM raw WHERE value IS NOT NULL),
arrivals AS (
    SELECT *, lag(value) OVER (PARTITION BY source, dataset_id, line_no ORDER BY loaded_at) AS before FROM versions
),
delays AS (
    SELECT a.source, a.dataset_id, date_trunc('month', loaded_at)::DATE AS month, before IS NOT NULL AS correction,
           floor((epoch_us(loaded_at) - epoch_us(start)) / 1000000)::BIGINT AS delay
    FROM arrivals a JOIN starts s ON a.source = s.source AND a.dataset_id = s.dataset_id
    WHERE before IS NULL OR before <> value
)
SELECT source, dataset_id, month, count(*) FILTER (WHERE NOT correction)::BIGINT AS lines,
       quantile_disc(delay, 0.5) FILTER (WHERE NOT correction) AS line_delay_median,
       max(delay) FILTER (WHERE NOT correction) AS line_delay_max,
       count(*) FILTER (WHERE correction)::BIGINT AS corrections,
       quantile_disc(delay, 0.5) FILTER (WHERE correction) AS correction_delay_median,
       max(delay) FILTER (WHERE correction) AS correction_delay_max
FROM delays GROUP BY source, dataset_id, month
