-- Distinct lab containers and repository samples per screening number, newest lists.
WITH lab AS (
WITH t AS (
  SELECT *, CASE WHEN contains(file_name, '_')
                  AND regexp_full_match(split_part(string_split(file_name, '_')[-1], '.', 1), '[0-9]{8}')
                 THEN try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d')::DATE
            END AS file_date
  FROM lab_containers
)
SELECT file_name, file_date,
       regexp_replace(patient_id, '\.0+$', '') AS patient_id,
       regexp_replace(screening_number, '\.0+$', '') AS screening_number,
       regexp_replace(accession_number, '\.0+$', '') AS accession_number,
       container_number,
       regexp_replace(container_barcode, '\.0+$', '') AS container_barcode,
       replace(protocol_visit_code, '*', '') AS protocol_visit_code,
       replace(visit_description, '*', '') AS visit_description,
       visit_datetime, specimen_collection_date, specimen_collection_time, container_receipt_date,
       smart_specimen_class, smart_specimen_class_description, smart_specimen_status,
       shipped_to_location_organization_name, shipped_on_datetime,
       regexp_replace(accession_number, '\.0+$', '')
         || CASE WHEN length(container_number) = 1 THEN '0' || container_number
                 ELSE container_number END AS specimen_id
FROM t WHERE file_date = (SELECT max(file_date) FROM t)
), repo AS (
WITH t AS (
  SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d')::DATE AS file_date
  FROM repository_samples
)
SELECT file_name, file_date, visit_name,
       regexp_replace(enrollmentnum, '\.0+$', '') AS enrollment_number,
       regexp_replace(screeningnum, '\.0+$', '') AS screening_number,
       sampleid AS sample_id, external_barcode, parent_external_barcode,
       sampletype AS sample_type, samplestatus AS sample_status,
       firstcustodialdepartment AS received_by, first_received_date AS received_date, location
FROM t WHERE file_date = (SELECT max(file_date) FROM t)
), l AS (
  SELECT screening_number, count(DISTINCT specimen_id) AS n FROM lab
  WHERE screening_number IS NOT NULL GROUP BY 1
), r AS (
  SELECT screening_number, count(DISTINCT sample_id) AS n FROM repo
  WHERE screening_number IS NOT NULL GROUP BY 1
)
SELECT coalesce(l.screening_number, r.screening_number) AS screening_number,
       coalesce(l.n, 0) AS lab_containers, coalesce(r.n, 0) AS repository_samples
FROM l FULL OUTER JOIN r ON l.screening_number = r.screening_number
