-- Copies per card by a recursive walk over every feeding chain (one row per chain).
WITH RECURSIVE cur AS (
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
cards AS (SELECT dataset_id, line_no, card_id, len(list_distinct(list_filter(l, lambda x: list_contains(r, x)))) AS m FROM parsed),
edges AS (
    SELECT y.dataset_id, y.line_no AS from_line, x.line_no AS to_line
    FROM cards y JOIN cards x ON x.dataset_id = y.dataset_id AND x.card_id > y.card_id AND x.card_id <= y.card_id + y.m
),
chains(dataset_id, line_no) AS (
    SELECT dataset_id, line_no FROM cards
    UNION ALL
    SELECT e.dataset_id, e.to_line FROM chains c JOIN edges e ON e.dataset_id = c.dataset_id AND e.from_line = c.line_no
)
SELECT c.dataset_id, c.line_no, c.card_id, c.m::INTEGER AS matches, count(*)::DECIMAL(38, 0) AS copies
FROM cards c JOIN chains h USING (dataset_id, line_no)
GROUP BY c.dataset_id, c.line_no, c.card_id, c.m
