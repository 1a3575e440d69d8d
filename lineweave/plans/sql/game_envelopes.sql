-- Per game record: colour maxima, the limit check and the power.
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
),
peaks AS (
    SELECT dataset_id, line_no, category, max(amount) AS peak, bool_and(amount <= max_count) AS fits
    FROM amounts GROUP BY ALL
),
observed AS (SELECT dataset_id, line_no, len(parts)::INTEGER AS observations FROM split)
SELECT dataset_id, line_no, any_value(observations) AS observations,
       any_value(peak) FILTER (category = 'red') AS red_max, any_value(peak) FILTER (category = 'green') AS green_max,
       any_value(peak) FILTER (category = 'blue') AS blue_max, bool_and(fits) AS within_limits,
       list_reduce(list(peak), lambda x, y: x * y)::BIGINT AS power
FROM peaks JOIN observed USING (dataset_id, line_no) GROUP BY dataset_id, line_no
