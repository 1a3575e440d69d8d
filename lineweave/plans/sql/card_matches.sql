-- Per card: distinct shared tokens, their number and the score.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM card_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
sq AS (SELECT dataset_id, line_no, regexp_replace(value, ' +', ' ', 'g') AS s FROM cur),
parsed AS (
    SELECT dataset_id, line_no,
           regexp_extract(s, 'Card ([0-9]+): ([0-9 ]+) \| ([0-9 ]+)', 1)::BIGINT AS card_id,
           list_filter(string_split(regexp_extract(s, 'Card ([0-9]+): ([0-9 ]+) \| ([0-9 ]+)', 2), ' '), lambda x: x <> '') AS l,
           list_filter(string_split(regexp_extract(s, 'Card ([0-9]+): ([0-9 ]+) \| ([0-9 ]+)', 3), ' '), lambda x: x <> '') AS r
    FROM sq WHERE regexp_matches(s, 'Card ([0-9]+): ([0-9 ]+) \| ([0-9 ]+)')
),
shared AS (SELECT *, list_sort(list_distinct(list_filter(l, lambda x: list_contains(r, x)))) AS sh FROM parsed)
SELECT dataset_id, line_no, card_id, sh AS shared, len(sh)::INTEGER AS matches,
       CASE WHEN len(sh) >= 1 THEN (1::BIGINT << (len(sh) - 1)) END AS score
FROM shared
