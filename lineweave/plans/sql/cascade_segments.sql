-- Per card file: stretches of ids that no copy crosses, with their cards and copy totals.
-- Copies come from a recursive walk over every feeding chain (one row per chain).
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
),
copies AS (SELECT dataset_id, line_no, count(*)::HUGEINT AS copies FROM chains GROUP BY dataset_id, line_no),
ids AS (SELECT dataset_id, card_id, max(card_id + m) AS reach FROM cards GROUP BY dataset_id, card_id),
starts AS (
    SELECT *, CASE WHEN coalesce(max(reach) OVER (PARTITION BY dataset_id ORDER BY card_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) < card_id
                   THEN 1 ELSE 0 END AS is_start
    FROM ids
),
numbered AS (SELECT *, sum(is_start) OVER (PARTITION BY dataset_id ORDER BY card_id) AS segment_no FROM starts),
seg_ids AS (
    SELECT dataset_id, segment_no, min(card_id) AS first_id, max(card_id) AS last_id FROM numbered GROUP BY dataset_id, segment_no
)
SELECT s.dataset_id, s.segment_no::BIGINT AS segment_no, s.first_id, s.last_id, count(*) AS cards,
       CASE WHEN sum(k.copies) < 100000000000000000000000000000000000000::HUGEINT THEN sum(k.copies) END::DECIMAL(38, 0)
         AS total_copies
FROM seg_ids s
JOIN cards c ON c.dataset_id = s.dataset_id AND c.card_id BETWEEN s.first_id AND s.last_id
JOIN copies k ON k.dataset_id = c.dataset_id AND k.line_no = c.line_no
GROUP BY s.dataset_id, s.segment_no, s.first_id, s.last_id
