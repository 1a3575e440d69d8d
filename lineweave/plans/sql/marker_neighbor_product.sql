-- Per grid file: stars, stars touched by exactly two spans and the sum of their products.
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
    SELECT m.dataset_id, m.line_no, m.i, count(p.s) AS n, min(p.value) AS v1, max(p.value) AS v2
    FROM markers m LEFT JOIN pairs p ON p.dataset_id = m.dataset_id AND p.mr = m.line_no AND p.mc = m.i
    WHERE m.ch = '*' GROUP BY m.dataset_id, m.line_no, m.i
),
per_file AS (
    SELECT dataset_id, count(*) AS stars, count(*) FILTER (WHERE n = 2) AS paired,
           sum(v1::HUGEINT * v2) FILTER (WHERE n = 2) AS product_sum
    FROM per_star GROUP BY dataset_id
)
SELECT f.dataset_id, coalesce(p.stars, 0)::BIGINT AS stars, coalesce(p.paired, 0)::BIGINT AS paired_stars,
       p.product_sum::DECIMAL(38, 0) AS product_sum
FROM files f LEFT JOIN per_file p USING (dataset_id)
