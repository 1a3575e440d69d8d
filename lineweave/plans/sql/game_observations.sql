-- One row per observation of every game line, with the count of each colour.
WITH latest AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM game_lines WHERE value IS NOT NULL GROUP BY ALL
),
split AS (
    SELECT dataset_id, line_no, string_split(regexp_replace(value, '^Game [1-9]+: ', ''), '; ') AS parts
    FROM latest WHERE regexp_replace(value, '^Game [1-9]+: ', '') <> ''
),
amounts AS (
    SELECT s.dataset_id, s.line_no, n.obs_no, c.category, c.max_count,
           coalesce(TRY_CAST(regexp_extract(s.parts[n.obs_no], '([0-9]+) ' || c.category, 1) AS BIGINT), 0) AS amount
    FROM split s, unnest(range(1, len(s.parts) + 1)) AS n(obs_no), category_limits c
)
SELECT dataset_id, line_no, obs_no::INTEGER AS obs_no,
       any_value(amount) FILTER (category = 'red') AS red,
       any_value(amount) FILTER (category = 'green') AS green,
       any_value(amount) FILTER (category = 'blue') AS blue
FROM amounts GROUP BY dataset_id, line_no, obs_no
