-- Seed numbers of files with exactly one seeds line.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM almanac_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
seeds AS (
    SELECT dataset_id, any_value(value) AS value FROM cur WHERE starts_with(value, 'seeds:')
    GROUP BY dataset_id HAVING count(*) = 1
),
nums AS (SELECT dataset_id, regexp_extract_all(substring(value, 7), '[0-9]+') AS n FROM seeds)
SELECT dataset_id, unnest(range(1, len(n) + 1))::INTEGER AS pos, unnest(n)::BIGINT AS value FROM nums
