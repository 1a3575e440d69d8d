-- Every character other than '.' of the grid rows, with its row and column.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM grid_rows WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
c AS (SELECT dataset_id, line_no, value, unnest(range(1, length(value) + 1)) AS i FROM cur)
SELECT dataset_id, line_no AS row_no, i::INTEGER AS col_no, substring(value, i, 1) AS ch
FROM c WHERE substring(value, i, 1) <> '.'
