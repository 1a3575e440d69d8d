-- Game lines that break the record grammar or whose label is not their line number.
WITH cur AS (
    SELECT dataset_id, line_no, arg_max(value, loaded_at) AS value
    FROM game_lines WHERE value IS NOT NULL GROUP BY dataset_id, line_no
),
cats AS (SELECT '(?:' || string_agg(category, '|' ORDER BY category) || ')' AS c FROM category_limits),
pat AS (
    SELECT c, '[0-9]+ ' || c || '(?:, [0-9]+ ' || c || ')*' AS obs FROM cats
),
checked AS (
    SELECT dataset_id, line_no, value,
           regexp_full_match(value, 'Game [0-9]+: ' || obs || '(?:; ' || obs || ')*')
             AND list_bool_and(list_transform(string_split(value, '; '),
                   lambda o: len(regexp_extract_all(o, '[0-9]+ (' || c || ')', 1))
                             = len(list_distinct(regexp_extract_all(o, '[0-9]+ (' || c || ')', 1))))) AS well_formed,
           regexp_extract(value, '^Game ([^:]*):', 1) AS label_text
    FROM cur, pat
)
SELECT dataset_id, line_no, value, well_formed,
       CASE WHEN regexp_full_match(label_text, '[0-9]+') THEN TRY_CAST(label_text AS BIGINT) END AS label
FROM checked
WHERE NOT well_formed
   OR NOT regexp_full_match(label_text, '[0-9]+')
   OR TRY_CAST(label_text AS BIGINT) IS NULL
   OR TRY_CAST(label_text AS BIGINT) <> line_no
