-- Per card file: the longest feeding chain.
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
    SELECT y.dataset_id, y.line_no AS from_line, y.card_id AS from_id, x.line_no AS to_line, x.card_id AS to_id
    FROM cards y JOIN cards x ON x.dataset_id = y.dataset_id AND x.card_id > y.card_id AND x.card_id <= y.card_id + y.m
),
chains(dataset_id, line_no, depth) AS (
    SELECT dataset_id, line_no, 0 FROM cards
    UNION
    SELECT e.dataset_id, e.to_line, c.depth + 1 FROM chains c JOIN edges e ON e.dataset_id = c.dataset_id AND e.from_line = c.line_no
),
n AS (SELECT dataset_id, count(*) AS cards FROM cards GROUP BY dataset_id)
SELECT n.dataset_id, n.cards::BIGINT AS cards, max(c.depth)::INTEGER AS longest_path
FROM n JOIN chains c USING (dataset_id) GROUP BY n.dataset_id, n.cards
