-- Header width of the newest file of every inventory and results dataset.
WITH newest AS (
SELECT folder, dataset, path, file_name, modified_at, size_bytes FROM (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         string_split(regexp_extract(path, '^(.*)/[^/]*$', 1), '/')[-1] AS dataset,
         path, string_split(path, '/')[-1] AS file_name, modified_at, size_bytes,
         row_number() OVER (PARTITION BY regexp_extract(path, '^(.*)/[^/]*$', 1)
                            ORDER BY modified_at DESC, path DESC) AS rn
  FROM share_files
  WHERE share = 'lake' AND ends_with(string_split(path, '/')[-1], '.csv')
) WHERE rn = 1
), k AS (
  SELECT 'inventory' AS kind, * FROM newest
  WHERE contains(lower(dataset), '_h') AND contains(lower(dataset), '_inv')
  UNION ALL
  SELECT 'results', * FROM newest
  WHERE contains(lower(dataset), '_h') AND contains(lower(dataset), '_res')
)
SELECT k.kind, k.folder, k.path,
       len(regexp_extract_all(s.first_line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1))::INT AS ncol
FROM k JOIN share_files s ON s.path = k.path
