-- Per race file: the number of (Time, Distance) pairs and the exact product of their win counts.
-- A count is found from the exact integer square root of T^2 - 4D (a float estimate corrected
-- by squaring nearby candidates), then the first win is confirmed with integer arithmetic.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM race_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
t AS (SELECT dataset_id, line_no, regexp_extract_all(substring(value, 7), '[0-9]+') AS n
      FROM cur WHERE starts_with(value, 'Time: ')),
d AS (SELECT dataset_id, line_no, regexp_extract_all(substring(value, 11), '[0-9]+') AS n
      FROM cur WHERE starts_with(value, 'Distance: ')),
p AS (
    SELECT t.dataset_id, t.n AS tn, d.n AS dn, unnest(range(1, least(len(t.n), len(d.n)) + 1)) AS pos
    FROM t JOIN d USING (dataset_id)
),
races AS (SELECT dataset_id, tn[pos]::HUGEINT AS t, dn[pos]::HUGEINT AS d FROM p),
disc AS (SELECT *, t * t - 4 * d AS q FROM races),
root AS (
    SELECT *, CASE WHEN q >= 0 THEN list_max(list_filter(
                  range(greatest(floor(sqrt(q::DOUBLE))::BIGINT - 1000, 0), floor(sqrt(q::DOUBLE))::BIGINT + 1001),
                  lambda s: s::HUGEINT * s <= q)) END AS s
    FROM disc
),
first_win AS (
    SELECT *, list_filter(range(greatest((t - s) // 2 - 2, 0)::BIGINT, ((t - s) // 2 + 3)::BIGINT),
                          lambda h: h <= t // 2 AND h::HUGEINT * (t - h) > d)[1] AS lo
    FROM root
),
counts AS (SELECT dataset_id, coalesce(t - 2 * lo + 1, 0) AS c FROM first_win),
per_file AS (
    SELECT dataset_id, count(*) AS pairs, bool_or(c = 0) AS has_zero,
           list(c) AS cs
    FROM counts GROUP BY dataset_id
),
products AS (SELECT *, try(list_reduce(cs, lambda a, b: a * b)) AS prod FROM per_file)
SELECT f.dataset_id, coalesce(p.pairs, 0) AS pairs,
       CASE WHEN p.pairs IS NULL THEN NULL
            WHEN p.has_zero THEN 0
            WHEN p.prod IS NULL OR p.prod >= 100000000000000000000000000000000000000::HUGEINT THEN NULL
            ELSE p.prod END::DECIMAL(38, 0) AS product
FROM (SELECT DISTINCT dataset_id FROM cur) f LEFT JOIN products p USING (dataset_id)
