-- Distinct renames and creations from the rule files of inventory datasets.
WITH f AS (
  SELECT body FROM share_files
  WHERE share = 'lake'
    AND contains(lower(string_split(regexp_extract(path, '^(.*)/[^/]*$', 1), '/')[-1]), '_h')
    AND contains(lower(string_split(regexp_extract(path, '^(.*)/[^/]*$', 1), '/')[-1]), '_inv')
    AND ends_with(string_split(path, '/')[-1], '.json') AND starts_with(ltrim(body), '[')
), r AS (
  SELECT unnest(from_json(body, '[{"oldColumnName":"VARCHAR","newColumnName":"VARCHAR"}]')) AS r
  FROM f
)
SELECT DISTINCT r.oldColumnName AS old_column_name,
       replace(replace(replace(replace(replace(replace(r.newColumnName, 'Samples.', ''),
         'Specimens.', ''), 'Sample.', ''), 'Specimen.', ''), 'Assays.', ''), 'Study.', '')
         AS new_column_name
FROM r WHERE r IS NOT NULL AND r.newColumnName IS NOT NULL
