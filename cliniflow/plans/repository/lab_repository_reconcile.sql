-- Lab containers of the newest snapshot full-joined to repository lineages on the specimen id.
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
), lin AS (
WITH r AS (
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
), typed AS (
  SELECT *, CASE sample_type WHEN 'Nasal Swab' THEN 3 WHEN 'Serum' THEN 2
                             WHEN 'Bronchosorption' THEN 2 WHEN 'Blood' THEN 1
                             WHEN 'Epithelial Brushing' THEN 1 WHEN 'Urine' THEN 1
                             WHEN 'Endobronchial Biopsy' THEN 1 END AS depth
  FROM r
), l1 AS (SELECT * FROM typed WHERE depth IS NOT NULL AND parent_external_barcode IS NULL),
l2 AS (SELECT * FROM typed WHERE depth >= 2 AND parent_external_barcode IS NOT NULL
                             AND (depth = 3 OR external_barcode IS NOT NULL)),
l3 AS (SELECT * FROM typed WHERE depth = 3 AND parent_external_barcode IS NOT NULL)
SELECT l1.sample_type, l1.visit_name, l1.enrollment_number, l1.screening_number, l1.file_name,
       l1.file_date,
       l1.sample_id AS level1_sample_id, l1.external_barcode AS level1_barcode,
       l1.sample_status AS level1_status, l1.received_date AS level1_received_date,
       l1.location AS level1_location,
       l2.sample_id AS level2_sample_id, l2.external_barcode AS level2_barcode,
       l2.sample_status AS level2_status, l2.received_date AS level2_received_date,
       l2.location AS level2_location,
       l3.sample_id AS level3_sample_id, l3.external_barcode AS level3_barcode,
       l3.sample_status AS level3_status, l3.received_date AS level3_received_date,
       l3.location AS level3_location
FROM l1
LEFT JOIN l2 ON l2.sample_type = l1.sample_type AND l2.parent_external_barcode = l1.external_barcode
LEFT JOIN l3 ON l3.sample_type = l2.sample_type AND l3.parent_external_barcode = l2.external_barcode
)
SELECT lab.specimen_id, lab.container_barcode, lab.protocol_visit_code,
       lab.screening_number AS lab_screening_number,
       lin.level1_sample_id, lin.level2_sample_id, lin.level3_sample_id, lin.sample_type,
       lin.screening_number AS repository_screening_number,
       coalesce(lab.screening_number, lin.screening_number, 'screening_number_not_found')
         AS screening_number
FROM lab FULL OUTER JOIN lin ON lab.specimen_id = lin.level1_barcode
