-- Validity intervals of each container's status across the monthly lab snapshots.
WITH t AS (
  SELECT regexp_replace(accession_number, '\.0+$', '') AS accession_number, container_number,
         smart_specimen_status,
         try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d')::DATE AS file_date
  FROM lab_containers
), seq AS (
  SELECT file_date, row_number() OVER (ORDER BY file_date) AS seq
  FROM (SELECT DISTINCT file_date FROM t WHERE file_date IS NOT NULL)
), st AS (
  SELECT accession_number, container_number, t.file_date, seq.seq,
         max(smart_specimen_status) AS status
  FROM t JOIN seq ON t.file_date = seq.file_date GROUP BY ALL
), marks AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1
                   OR lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS s
  FROM st WINDOW w AS (PARTITION BY accession_number, container_number ORDER BY seq)
), runs AS (
  SELECT *, sum(s) OVER (PARTITION BY accession_number, container_number ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marks
), spans AS (
  SELECT accession_number, container_number, run, max(status) AS status,
         min(file_date) AS valid_from, max(seq) AS last_seq
  FROM runs GROUP BY ALL
)
SELECT accession_number, container_number, status AS smart_specimen_status, valid_from,
       seq.file_date AS valid_to
FROM spans LEFT JOIN seq ON seq.seq = spans.last_seq + 1
