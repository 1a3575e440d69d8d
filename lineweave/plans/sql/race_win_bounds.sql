-- Per race: first and last winning hold time and their number; the first win is found
-- near the floating-point root and confirmed with exact integer arithmetic.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM race_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
t AS (SELECT dataset_id, line_no, regexp_extract_all(substring(value, 7), '[0-9]+') AS n
      FROM cur WHERE starts_with(value, 'Time: ')),
d AS (SELECT dataset_id, line_no, regexp_extract_all(substring(value, 11), '[0-9]+') AS n
      FROM cur WHERE starts_with(value, 'Distance: ')),
p AS (
    SELECT t.dataset_id, t.line_no AS time_line, d.line_no AS distance_line, t.n AS tn, d.n AS dn,
           unnest(range(1, least(len(t.n), len(d.n)) + 1)) AS pos
    FROM t JOIN d USING (dataset_id)
),
races AS (SELECT dataset_id, time_line, distance_line, pos, tn[pos]::BIGINT AS t, dn[pos]::BIGINT AS d FROM p),
guess AS (
    SELECT *, CASE WHEN t::DOUBLE * t - 4.0 * d < 0 THEN 0
                   ELSE greatest(0, floor((t - sqrt(t::DOUBLE * t - 4.0 * d)) / 2)::BIGINT - 2) END AS g
    FROM races
),
first_win AS (
    SELECT *, list_filter(range(g, g + 6), lambda h: h <= t // 2 AND h::HUGEINT * (t - h) > d)[1] AS lo FROM guess
)
SELECT dataset_id, time_line, distance_line, pos::INTEGER AS pos, t, d, lo AS first_win, t - lo AS last_win,
       coalesce(t - 2 * lo + 1, 0)::BIGINT AS wins
FROM first_win
