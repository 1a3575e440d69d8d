-- Per token file: lines, coded lines and the sum of first/last digit codes.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM token_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
alts AS (SELECT string_agg(token, '|' ORDER BY length(token) DESC, token) AS a FROM digit_words),
ends AS (
    SELECT dataset_id, line_no,
           nullif(regexp_extract(value, '(' || a || ')', 1), '') AS first_tok,
           nullif(regexp_extract(value, '(?s)^.*(' || a || ')', 1), '') AS last_tok
    FROM cur, alts
),
codes AS (
    SELECT e.dataset_id, e.line_no, f.digit * 10 + l.digit AS code
    FROM ends e
    LEFT JOIN digit_words f ON f.token = e.first_tok
    LEFT JOIN digit_words l ON l.token = e.last_tok
)
SELECT dataset_id, count(*)::BIGINT AS lines, count(code)::BIGINT AS coded_lines, sum(code)::BIGINT AS code_sum
FROM codes GROUP BY dataset_id
