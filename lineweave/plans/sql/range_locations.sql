-- Per seed range: the least location any of its members reaches after the last stage.
WITH RECURSIVE cur AS (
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
             + regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 3)::BIGINT AS hi,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 1)::BIGINT
             - regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 2)::BIGINT AS delta
    FROM sec s JOIN heads h USING (dataset_id, section_no) WHERE regexp_full_match(value, '[0-9]+ [0-9]+ [0-9]+')
),
-- Per file and stage, the stretches no rule covers (between sentinels at 0 and 2^62): identity rules.
bounds AS (
    SELECT dataset_id, stage_no, lo, hi FROM rules WHERE lo < hi
    UNION ALL
    SELECT f.dataset_id, m.stage_no, x AS lo, x AS hi
    FROM (SELECT DISTINCT dataset_id FROM cur) f, map_stages m, (VALUES (0::BIGINT), (4611686018427387904::BIGINT)) v(x)
),
marked AS (
    SELECT *, CASE WHEN lo > max(hi) OVER (PARTITION BY dataset_id, stage_no ORDER BY lo, hi
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   OR row_number() OVER (PARTITION BY dataset_id, stage_no ORDER BY lo, hi) = 1 THEN 1 ELSE 0 END AS new_piece
    FROM bounds
),
grouped AS (SELECT *, sum(new_piece) OVER (PARTITION BY dataset_id, stage_no ORDER BY lo, hi) AS piece FROM marked),
pieces AS (SELECT dataset_id, stage_no, min(lo) AS lo, max(hi) AS hi FROM grouped GROUP BY dataset_id, stage_no, piece),
gaps AS (
    SELECT dataset_id, stage_no, prev_hi AS lo, lo AS hi, 0::BIGINT AS delta
    FROM (SELECT *, lag(hi) OVER (PARTITION BY dataset_id, stage_no ORDER BY lo) AS prev_hi FROM pieces)
    WHERE prev_hi < lo
),
maps AS (SELECT dataset_id, stage_no, lo, hi, delta FROM rules WHERE lo < hi UNION ALL SELECT * FROM gaps),
seeds AS (
    SELECT dataset_id, any_value(value) AS value FROM cur WHERE starts_with(value, 'seeds:')
    GROUP BY dataset_id HAVING count(*) = 1
),
nums AS (SELECT dataset_id, regexp_extract_all(substring(value, 7), '[0-9]+') AS n FROM seeds),
points AS (SELECT dataset_id, unnest(range(1, len(n) + 1))::INTEGER AS pos, unnest(n)::BIGINT AS seed FROM nums),
ranges AS (
    SELECT a.dataset_id, ((a.pos + 1) // 2)::INTEGER AS range_no, a.seed AS lo, a.seed + b.seed AS hi
    FROM points a JOIN points b ON b.dataset_id = a.dataset_id AND b.pos = a.pos + 1
    WHERE a.pos % 2 = 1
),
-- Every interval image of every range after each stage; images of a union are the union of images.
walk(dataset_id, range_no, stage, lo, hi) AS (
    SELECT dataset_id, range_no, 0, lo, hi FROM ranges WHERE lo < hi
    UNION
    SELECT w.dataset_id, w.range_no, w.stage + 1, greatest(w.lo, m.lo) + m.delta, least(w.hi, m.hi) + m.delta
    FROM walk w JOIN maps m ON m.dataset_id = w.dataset_id AND m.stage_no = w.stage + 1
                            AND m.lo < w.hi AND w.lo < m.hi
    WHERE w.stage < 7
)
, final AS (SELECT dataset_id, range_no, min(lo) AS min_location FROM walk WHERE stage = 7 GROUP BY dataset_id, range_no)
SELECT r.dataset_id, r.range_no, r.lo, r.hi, f.min_location
FROM ranges r LEFT JOIN final f USING (dataset_id, range_no)
