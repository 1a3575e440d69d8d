-- Pairs of rules of one stage whose source intervals share at least one integer.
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
    SELECT s.dataset_id, h.stage_no, s.line_no,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 2)::BIGINT AS lo,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 2)::BIGINT
             + regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 3)::BIGINT AS hi
    FROM sec s JOIN heads h USING (dataset_id, section_no) WHERE regexp_full_match(value, '[0-9]+ [0-9]+ [0-9]+')
)
SELECT a.dataset_id, a.stage_no, a.line_no AS line_a, b.line_no AS line_b,
       greatest(a.lo, b.lo) AS overlap_lo, least(a.hi, b.hi) AS overlap_hi
FROM rules a JOIN rules b ON b.dataset_id = a.dataset_id AND b.stage_no = a.stage_no AND a.line_no < b.line_no
                         AND a.lo < b.hi AND b.lo < a.hi
WHERE a.lo < a.hi AND b.lo < b.hi
