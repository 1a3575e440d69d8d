-- Per game file: records, records within the colour limits and the sum of their line numbers.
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
records AS (SELECT dataset_id, line_no, bool_and(fits) AS fits FROM peaks GROUP BY ALL)
SELECT dataset_id, count(r.line_no)::BIGINT AS records, count_if(coalesce(r.fits, false))::BIGINT AS within_limits,
       sum(CASE WHEN r.fits THEN r.line_no END)::BIGINT AS id_sum
FROM latest LEFT JOIN records r USING (dataset_id, line_no) GROUP BY dataset_id
