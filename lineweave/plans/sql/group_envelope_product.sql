-- Per game file: records and the sum of the products of the colour maxima.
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
powers AS (
    SELECT dataset_id, line_no, list_reduce(list(peak::HUGEINT), lambda x, y: x * y) AS power FROM peaks GROUP BY ALL
)
SELECT dataset_id, count(p.line_no)::BIGINT AS records, sum(p.power)::DECIMAL(38, 0) AS power_sum
FROM latest LEFT JOIN powers p USING (dataset_id, line_no) GROUP BY dataset_id
