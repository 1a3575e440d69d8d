-- Per almanac file and stage: rules, integers covered by their union, its maximal pieces, extremes.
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
    SELECT s.dataset_id, h.stage_no,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 2)::BIGINT AS lo,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 2)::BIGINT
             + regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 3)::BIGINT AS hi
    FROM sec s JOIN heads h USING (dataset_id, section_no) WHERE regexp_full_match(value, '[0-9]+ [0-9]+ [0-9]+')
),
marked AS (
    SELECT *, CASE WHEN lo > max(hi) OVER (PARTITION BY dataset_id, stage_no ORDER BY lo, hi
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   OR row_number() OVER (PARTITION BY dataset_id, stage_no ORDER BY lo, hi) = 1 THEN 1 ELSE 0 END AS new_piece
    FROM rules WHERE lo < hi
),
grouped AS (SELECT *, sum(new_piece) OVER (PARTITION BY dataset_id, stage_no ORDER BY lo, hi) AS piece FROM marked),
pieces AS (SELECT dataset_id, stage_no, min(lo) AS lo, max(hi) AS hi FROM grouped GROUP BY dataset_id, stage_no, piece),
union_size AS (
    SELECT dataset_id, stage_no, sum(hi - lo)::BIGINT AS covered, count(*) AS pieces FROM pieces GROUP BY dataset_id, stage_no
),
per_stage AS (
    SELECT dataset_id, stage_no, count(*) AS rules,
           min(lo) FILTER (WHERE lo < hi) AS min_lo, max(hi) FILTER (WHERE lo < hi) AS max_hi
    FROM rules GROUP BY dataset_id, stage_no
)
SELECT p.dataset_id, p.stage_no, p.rules, coalesce(u.covered, 0)::BIGINT AS covered,
       coalesce(u.pieces, 0)::BIGINT AS pieces, p.min_lo, p.max_hi
FROM per_stage p LEFT JOIN union_size u USING (dataset_id, stage_no)
