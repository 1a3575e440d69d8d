-- Interval rules of every stage: rule lines of every section holding the stage's header.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM almanac_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
sec AS (
    SELECT *, sum(CASE WHEN value = '' THEN 1 ELSE 0 END) OVER (PARTITION BY dataset_id ORDER BY line_no) AS section_no
    FROM cur
),
heads AS (SELECT DISTINCT s.dataset_id, s.section_no, m.stage_no FROM sec s JOIN map_stages m ON m.header = s.value),
rules AS (
    SELECT dataset_id, section_no, line_no,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 1)::BIGINT AS dest,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 2)::BIGINT AS source,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 3)::BIGINT AS length
    FROM sec WHERE regexp_full_match(value, '[0-9]+ [0-9]+ [0-9]+')
)
SELECT r.dataset_id, h.stage_no, r.line_no, dest, source, length, source AS lo, source + length AS hi,
       dest - source AS delta
FROM rules r JOIN heads h USING (dataset_id, section_no)
