-- Per grid file: rows, the most frequent width (smallest on a tie), extremes, ragged rows,
-- rows ending in a carriage return, and line numbers missing between the first and last row.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM grid_rows WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
lens AS (SELECT dataset_id, line_no, length(value) AS len, ends_with(value, chr(13)) AS cr FROM cur),
modal AS (
    SELECT dataset_id, arg_min(len, (-n, len)) AS width
    FROM (SELECT dataset_id, len, count(*) AS n FROM lens GROUP BY dataset_id, len) GROUP BY dataset_id
)
SELECT l.dataset_id, count(*) AS rows, any_value(m.width)::INTEGER AS width,
       min(l.len)::INTEGER AS min_width, max(l.len)::INTEGER AS max_width,
       count(*) FILTER (WHERE l.len <> m.width) AS ragged_rows,
       count(*) FILTER (WHERE l.cr) AS cr_rows,
       max(l.line_no) - min(l.line_no) + 1 - count(*) AS missing_rows
FROM lens l JOIN modal m USING (dataset_id)
GROUP BY l.dataset_id
