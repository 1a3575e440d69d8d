-- Stars touched by exactly two spans, with both values and their product.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM grid_rows WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
c AS (SELECT dataset_id, line_no, unnest(range(1, length(value) + 1)) AS i, value FROM cur),
cells AS (SELECT dataset_id, line_no, i, substring(value, i, 1) AS ch FROM c),
d AS (SELECT * FROM cells WHERE ch BETWEEN '0' AND '9'),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY dataset_id, line_no ORDER BY i) AS run FROM d),
spans AS (
    SELECT dataset_id, line_no AS row_no, min(i) AS s, max(i) AS e, string_agg(ch, '' ORDER BY i)::BIGINT AS value
    FROM runs GROUP BY dataset_id, line_no, run
),
markers AS (SELECT * FROM cells WHERE NOT (ch BETWEEN '0' AND '9') AND ch <> '.'),
pairs AS (
    SELECT s.dataset_id, s.row_no, s.s, s.value, m.line_no AS mr, m.i AS mc, m.ch
    FROM spans s JOIN markers m
      ON m.dataset_id = s.dataset_id AND m.line_no BETWEEN s.row_no - 1 AND s.row_no + 1 AND m.i BETWEEN s.s - 1 AND s.e + 1
),
files AS (SELECT DISTINCT dataset_id FROM cur),
per_star AS (
    SELECT dataset_id, mr, mc, count(*) AS n, min(value) AS v1, max(value) AS v2
    FROM pairs WHERE ch = '*' GROUP BY dataset_id, mr, mc
)
SELECT dataset_id, mr AS row_no, mc::INTEGER AS col_no, v1 AS value_1, v2 AS value_2,
       (v1::HUGEINT * v2)::DECIMAL(38, 0) AS product
FROM per_star WHERE n = 2
