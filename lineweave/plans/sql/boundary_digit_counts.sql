-- How often each (first digit, last digit) pair occurs over all current token lines.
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
)
SELECT f.digit AS first_digit, l.digit AS last_digit, count(*) AS lines, count(DISTINCT e.dataset_id) AS files
FROM ends e JOIN digit_words f ON f.token = e.first_tok JOIN digit_words l ON l.token = e.last_tok
GROUP BY f.digit, l.digit
