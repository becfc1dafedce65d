-- Lake folders with their number of files and CSV files.
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       string_split(regexp_extract(path, '^(.*)/[^/]*$', 1), '/')[-1] AS dataset,
       count(*) AS files,
       count(*) FILTER (WHERE ends_with(string_split(path, '/')[-1], '.csv')) AS csv_files
FROM share_files WHERE share = 'lake' GROUP BY 1, 2
