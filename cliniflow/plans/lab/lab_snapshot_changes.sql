-- Containers added, removed or changed between the two newest lab snapshots.
WITH t AS (
  SELECT regexp_replace(accession_number, '\.0+$', '') AS accession_number, container_number,
         smart_specimen_status,
         try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d')::DATE AS file_date
  FROM lab_containers
), d AS (SELECT max(file_date) AS newest,
                (SELECT max(file_date) FROM t WHERE file_date < (SELECT max(file_date) FROM t)) AS older
         FROM t),
st AS (
  SELECT accession_number, container_number, file_date, max(smart_specimen_status) AS status
  FROM t GROUP BY ALL
), n AS (SELECT * FROM st WHERE file_date = (SELECT newest FROM d)),
   o AS (SELECT * FROM st WHERE file_date = (SELECT older FROM d))
SELECT coalesce(o.accession_number, n.accession_number) AS accession_number,
       coalesce(o.container_number, n.container_number) AS container_number,
       CASE WHEN o.accession_number IS NULL THEN 'added'
            WHEN n.accession_number IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.status AS old_status, n.status AS new_status
FROM o FULL OUTER JOIN n
  ON o.accession_number = n.accession_number AND o.container_number = n.container_number
WHERE o.accession_number IS NULL OR n.accession_number IS NULL
   OR o.status IS DISTINCT FROM n.status
