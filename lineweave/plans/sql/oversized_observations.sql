-- Observation counts above their colour's limit.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM game_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
rest AS (SELECT dataset_id, line_no, regexp_replace(value, '^Game [1-9]+: ', '') AS r FROM cur),
obs AS (
    SELECT dataset_id, line_no, unnest(string_split(r, '; ')) AS o,
           generate_subscripts(string_split(r, '; '), 1) AS obs_no
    FROM rest WHERE r <> ''
)
SELECT dataset_id, line_no, obs_no::INTEGER AS obs_no, category,
       coalesce(nullif(regexp_extract(o, '([0-9]+) ' || category, 1), '')::BIGINT, 0) AS count, max_count
FROM obs, category_limits
WHERE coalesce(nullif(regexp_extract(o, '([0-9]+) ' || category, 1), '')::BIGINT, 0) > max_count
