-- Per race file: Time, Distance and other non-empty lines, and whether the sheet is well formed.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM race_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
kinds AS (
    SELECT dataset_id,
           starts_with(value, 'Time: ') AS is_t,
           starts_with(value, 'Distance: ') AS is_d,
           CASE WHEN starts_with(value, 'Time: ') THEN len(regexp_extract_all(substring(value, 7), '[0-9]+'))
                WHEN starts_with(value, 'Distance: ') THEN len(regexp_extract_all(substring(value, 11), '[0-9]+')) END AS n,
           value
    FROM cur
),
per_file AS (
    SELECT dataset_id,
           count(*) FILTER (WHERE is_t) AS time_lines,
           count(*) FILTER (WHERE is_d) AS distance_lines,
           count(*) FILTER (WHERE NOT is_t AND NOT is_d AND value <> '') AS other_lines,
           max(n) FILTER (WHERE is_t) AS tn,
           max(n) FILTER (WHERE is_d) AS dn
    FROM kinds GROUP BY dataset_id
),
one AS (
    SELECT *, time_lines = 1 AND distance_lines = 1 AS single FROM per_file
)
SELECT dataset_id, time_lines, distance_lines, other_lines,
       CASE WHEN single THEN tn END::INTEGER AS time_numbers,
       CASE WHEN single THEN dn END::INTEGER AS distance_numbers,
       single AND other_lines = 0 AND tn = dn AS valid
FROM one
