-- Seed numbers paired in order into start and length.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM almanac_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
seeds AS (
    SELECT dataset_id, any_value(value) AS value FROM cur WHERE starts_with(value, 'seeds:')
    GROUP BY dataset_id HAVING count(*) = 1
),
nums AS (SELECT dataset_id, regexp_extract_all(substring(value, 7), '[0-9]+') AS n FROM seeds),
points AS (SELECT dataset_id, unnest(range(1, len(n) + 1))::INTEGER AS pos, unnest(n)::BIGINT AS seed FROM nums)
SELECT a.dataset_id, ((a.pos + 1) // 2)::INTEGER AS range_no, a.seed AS start, b.seed AS length,
       a.seed AS lo, a.seed + b.seed AS hi
FROM points a JOIN points b ON b.dataset_id = a.dataset_id AND b.pos = a.pos + 1
WHERE a.pos % 2 = 1
