-- Occurrences of each header label across the newest inventory and results files.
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
), f AS (
  SELECT k.kind,
         unnest(regexp_extract_all(s.first_line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1)) AS raw
  FROM k JOIN share_files s ON s.path = k.path WHERE s.first_line IS NOT NULL
)
SELECT kind,
       CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
            THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS label,
       count(*) AS occurrences
FROM f GROUP BY 1, 2
