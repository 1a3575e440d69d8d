-- Card ids repeated within a file, and (card_id NULL) the current lines that are no card.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM card_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
sq AS (SELECT dataset_id, line_no, regexp_replace(value, ' +', ' ', 'g') AS s FROM cur),
tagged AS (
    SELECT dataset_id, line_no,
           CASE WHEN regexp_matches(s, 'Card ([0-9]+): ([0-9 ]+) \| ([0-9 ]+)')
                THEN regexp_extract(s, 'Card ([0-9]+): ([0-9 ]+) \| ([0-9 ]+)', 1)::BIGINT END AS card_id
    FROM sq
)
SELECT dataset_id, card_id, count(*) AS lines, min(line_no) AS first_line
FROM tagged
GROUP BY dataset_id, card_id
HAVING card_id IS NULL OR count(*) >= 2
