-- Time and Distance numbers zipped by position, every Time line with every Distance line.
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
)
SELECT dataset_id, time_line, distance_line, pos::INTEGER AS pos, tn[pos]::BIGINT AS t, dn[pos]::BIGINT AS d FROM p
