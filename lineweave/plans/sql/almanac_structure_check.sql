-- Per almanac file: seeds lines and numbers, stage headers present, repeated and in order,
-- zero-length rule lines and lines that are neither seeds, header, rule nor blank.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM almanac_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
tagged AS (
    SELECT c.dataset_id, c.line_no, c.value, m.stage_no,
           starts_with(c.value, 'seeds:') AS is_seeds,
           regexp_full_match(c.value, '[0-9]+ [0-9]+ [0-9]+') AS is_rule
    FROM cur c LEFT JOIN map_stages m ON m.header = c.value
),
per_file AS (
    SELECT dataset_id,
           count(*) FILTER (WHERE is_seeds) AS seeds_lines,
           coalesce(sum(len(regexp_extract_all(substring(value, 7), '[0-9]+'))) FILTER (WHERE is_seeds), 0)::BIGINT AS seed_numbers,
           count(*) FILTER (WHERE is_rule AND TRY_CAST(regexp_extract(value, '^([0-9]+) ([0-9]+) ([0-9]+)$', 3) AS BIGINT) = 0)
               AS zero_length_rules,
           count(*) FILTER (WHERE value <> '' AND NOT is_seeds AND stage_no IS NULL AND NOT is_rule) AS malformed_lines
    FROM tagged GROUP BY dataset_id
),
stage_counts AS (
    SELECT dataset_id, count(*)::INTEGER AS stages_present, count(*) FILTER (WHERE n >= 2)::INTEGER AS stages_repeated
    FROM (SELECT dataset_id, stage_no, count(*) AS n FROM tagged WHERE stage_no IS NOT NULL GROUP BY dataset_id, stage_no)
    GROUP BY dataset_id
),
orders AS (
    SELECT dataset_id, count(*) FILTER (WHERE prev >= stage_no) AS out_of_order
    FROM (SELECT dataset_id, stage_no, lag(stage_no) OVER (PARTITION BY dataset_id ORDER BY line_no) AS prev
          FROM tagged WHERE stage_no IS NOT NULL)
    GROUP BY dataset_id
)
SELECT p.dataset_id, p.seeds_lines, p.seed_numbers,
       coalesce(s.stages_present, 0) AS stages_present, coalesce(s.stages_repeated, 0) AS stages_repeated,
       coalesce(o.out_of_order, 0) = 0 AS in_order, p.zero_length_rules, p.malformed_lines
FROM per_file p LEFT JOIN stage_counts s USING (dataset_id) LEFT JOIN orders o USING (dataset_id)
