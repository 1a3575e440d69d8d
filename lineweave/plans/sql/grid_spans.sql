-- Digit runs of the grids by gaps and islands over the cells of each row.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM grid_rows WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
c AS (SELECT dataset_id, line_no, unnest(range(1, length(value) + 1)) AS i, value FROM cur),
d AS (
    SELECT dataset_id, line_no, i, substring(value, i, 1) AS ch FROM c
    WHERE substring(value, i, 1) BETWEEN '0' AND '9'
),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY dataset_id, line_no ORDER BY i) AS run FROM d)
SELECT dataset_id, line_no AS row_no, min(i)::INTEGER AS col_start, max(i)::INTEGER AS col_end,
       string_agg(ch, '' ORDER BY i) AS text, string_agg(ch, '' ORDER BY i)::BIGINT AS value
FROM runs GROUP BY dataset_id, line_no, run
