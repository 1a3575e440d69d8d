-- Per race file: all digits of the Time line and of the Distance line read as one race,
-- and its exact number of winning hold times (see threshold_count_product.sql for the count).
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM race_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
lines AS (
    SELECT dataset_id, starts_with(value, 'Time: ') AS is_t, starts_with(value, 'Distance: ') AS is_d,
           regexp_replace(value, '[^0-9]', '', 'g') AS digits
    FROM cur
),
per_file AS (
    SELECT dataset_id,
           count(*) FILTER (WHERE is_t) AS time_lines,
           count(*) FILTER (WHERE is_d) AS distance_lines,
           max(digits) FILTER (WHERE is_t) AS td,
           max(digits) FILTER (WHERE is_d) AS dd
    FROM lines GROUP BY dataset_id
),
ok AS (
    SELECT *, time_lines <= 1 AND distance_lines <= 1
              AND (td IS NULL OR length(td) BETWEEN 1 AND 18)
              AND (dd IS NULL OR length(dd) BETWEEN 1 AND 18) AS usable
    FROM per_file
),
vals AS (
    SELECT dataset_id, time_lines, distance_lines, usable,
           CASE WHEN usable THEN td::BIGINT END AS t, CASE WHEN usable THEN dd::BIGINT END AS d
    FROM ok
),
disc AS (SELECT *, t::HUGEINT * t - 4 * d::HUGEINT AS q FROM vals),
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
)
SELECT dataset_id, time_lines, distance_lines, t, d,
       CASE WHEN NOT usable THEN NULL
            WHEN t IS NULL OR d IS NULL THEN 0
            ELSE coalesce(t - 2 * lo + 1, 0) END::BIGINT AS count
FROM first_win
