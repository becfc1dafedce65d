-- Newest lab snapshot, cleaned, with specimen id and file date.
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
