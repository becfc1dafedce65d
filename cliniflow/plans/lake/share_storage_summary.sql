-- Files, bytes and empty files per share and lower-cased extension.
WITH f AS (
  SELECT share, string_split(path, '/')[-1] AS file_name, size_bytes FROM share_files
)
SELECT share,
       CASE WHEN contains(file_name, '.') THEN lower(string_split(file_name, '.')[-1]) ELSE '' END
         AS extension,
       count(*) AS files, sum(size_bytes) AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM f GROUP BY 1, 2
