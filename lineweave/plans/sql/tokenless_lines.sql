-- Token lines without any digit token.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM token_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
alts AS (SELECT string_agg(token, '|') AS a FROM digit_words)
SELECT dataset_id, line_no, value, length(value)::INTEGER AS chars
FROM cur, alts WHERE NOT regexp_matches(value, a)
