-- Samples whose parent barcode is no barcode of the same snapshot.
WITH repo AS (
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
)
SELECT sample_id, external_barcode, parent_external_barcode, sample_type
FROM repo
WHERE parent_external_barcode IS NOT NULL
  AND parent_external_barcode NOT IN (SELECT external_barcode FROM repo
                                      WHERE external_barcode IS NOT NULL)
