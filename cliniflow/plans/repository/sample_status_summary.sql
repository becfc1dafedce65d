-- Samples, subjects and roots per sample type and status of the newest sample list.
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
SELECT sample_type, sample_status, count(*) AS samples,
       count(DISTINCT screening_number) AS subjects,
       count(*) FILTER (WHERE parent_external_barcode IS NULL) AS roots
FROM repo GROUP BY 1, 2
