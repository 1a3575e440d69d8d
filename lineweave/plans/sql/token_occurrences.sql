-- Every digit token occurrence, found by testing every position against every token.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM token_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
pos AS (SELECT dataset_id, line_no, value, unnest(range(1, length(value) + 1)) AS i FROM cur)
SELECT p.dataset_id, p.line_no, p.i::INTEGER AS start, w.token, w.digit
FROM pos p JOIN digit_words w ON substring(p.value, p.i, length(w.token)) = w.token
