-- Blank-separated sections of the almanac files and the stage each header names.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM almanac_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
sec AS (
    SELECT *, sum(CASE WHEN value = '' THEN 1 ELSE 0 END) OVER (PARTITION BY dataset_id ORDER BY line_no) AS section_no
    FROM cur
),
per AS (
    SELECT dataset_id, section_no, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS lines,
           count(*) FILTER (WHERE regexp_full_match(value, '[0-9]+ [0-9]+ [0-9]+')) AS rule_lines,
           arg_min(value, line_no) FILTER (WHERE value <> '') AS header
    FROM sec GROUP BY dataset_id, section_no
)
SELECT p.dataset_id, p.section_no::BIGINT AS section_no, p.first_line, p.last_line, p.lines::BIGINT AS lines,
       p.rule_lines::BIGINT AS rule_lines, p.header, m.stage_no
FROM per p LEFT JOIN map_stages m ON m.header = p.header
