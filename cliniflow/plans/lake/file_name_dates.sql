-- Snapshot date token of every lake CSV file name.
WITH f AS (
  SELECT path, string_split(path, '/')[-1] AS file_name FROM share_files
  WHERE share = 'lake' AND ends_with(string_split(path, '/')[-1], '.csv')
), t AS (
  SELECT path, file_name,
         CASE WHEN contains(file_name, '_')
              THEN split_part(string_split(file_name, '_')[-1], '.', 1) END AS date_token
  FROM f
)
SELECT path, file_name, date_token,
       CASE WHEN regexp_full_match(date_token, '[0-9]{8}')
            THEN try_strptime(date_token, '%Y%m%d')::DATE END AS file_date
FROM t
