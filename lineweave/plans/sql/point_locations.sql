-- Every seed point walked through the seven stages value by value, with fan-out.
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
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 2)::BIGINT AS src,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 3)::BIGINT AS len,
           regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 1)::BIGINT AS dest
    FROM sec s JOIN heads h USING (dataset_id, section_no) WHERE regexp_full_match(value, '[0-9]+ [0-9]+ [0-9]+')
),
seeds AS (
    SELECT dataset_id, any_value(value) AS value FROM cur WHERE starts_with(value, 'seeds:')
    GROUP BY dataset_id HAVING count(*) = 1
),
nums AS (SELECT dataset_id, regexp_extract_all(substring(value, 7), '[0-9]+') AS n FROM seeds),
points AS (SELECT dataset_id, unnest(range(1, len(n) + 1))::INTEGER AS pos, unnest(n)::BIGINT AS seed FROM nums),
walk(dataset_id, pos, stage, v) AS (
    SELECT dataset_id, pos, 0, seed FROM points
    UNION
    SELECT w.dataset_id, w.pos, w.stage + 1, coalesce(w.v - r.src + r.dest, w.v)
    FROM walk w
    LEFT JOIN rules r ON r.dataset_id = w.dataset_id AND r.stage_no = w.stage + 1
                     AND w.v >= r.src AND w.v < r.src + r.len
    WHERE w.stage < 7
)
SELECT p.dataset_id, p.pos, p.seed, min(w.v) AS min_location, count(DISTINCT w.v)::BIGINT AS locations
FROM points p JOIN walk w ON w.dataset_id = p.dataset_id AND w.pos = p.pos AND w.stage = 7
GROUP BY p.dataset_id, p.pos, p.seed
