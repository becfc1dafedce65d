-- Specimen type and timepoint of each container row of the newest lab snapshot.
WITH t AS (
  SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d')::DATE AS file_date
  FROM lab_containers
), n AS (
  SELECT regexp_replace(accession_number, '\.0+$', '')
           || CASE WHEN length(container_number) = 1 THEN '0' || container_number
                   ELSE container_number END AS specimen_id,
         substr(smart_specimen_class, 1, 4) AS class_code
  FROM t WHERE file_date = (SELECT max(file_date) FROM t)
)
SELECT specimen_id, class_code,
       CASE WHEN class_code IN ('SM10', 'SM11', 'SM12', 'SM13') THEN 'Plasma'
            WHEN class_code IN ('SM01', 'SM02', 'SM03', 'SM04', 'SM05', 'SM06', 'SM07', 'SM09',
                                'SM14', 'SM15') THEN 'Serum' END AS specimen_type,
       CASE WHEN class_code IN ('SM02', 'SM07', 'SM09', 'SM11', 'SM15') THEN 'PREDOSE'
            WHEN class_code IN ('SM03', 'SM12') THEN 'EOI'
            WHEN class_code = 'SM04' THEN '2HR'
            WHEN class_code IN ('SM05', 'SM13') THEN '24HR'
            WHEN class_code IN ('SM01', 'SM06', 'SM10', 'SM14') THEN '' END AS timepoint
FROM n
