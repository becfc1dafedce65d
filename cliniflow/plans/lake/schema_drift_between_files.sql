-- Labels added and removed between consecutive CSVs of each lake folder.
WITH f AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, path, modified_at,
         list_transform(regexp_extract_all(first_line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS labels
  FROM share_files
  WHERE share = 'lake' AND ends_with(string_split(path, '/')[-1], '.csv')
    AND first_line IS NOT NULL
), p AS (
  SELECT *, lag(path) OVER w AS previous_path, lag(labels) OVER w AS prev_labels
  FROM f WINDOW w AS (PARTITION BY folder ORDER BY modified_at, path)
)
SELECT folder, path, previous_path,
       list_sort(list_distinct(list_filter(labels, lambda x: NOT list_contains(prev_labels, x)))) AS added,
       list_sort(list_distinct(list_filter(prev_labels, lambda x: NOT list_contains(labels, x)))) AS removed
FROM p WHERE previous_path IS NOT NULL
