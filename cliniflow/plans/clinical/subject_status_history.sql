-- Reported status sequence per screening number across status files, all studies.
WITH rows AS (
  SELECT DISTINCT s.screening_number,
         CASE WHEN regexp_full_match(substr(s.source_file_name, 25, 8), '[0-9]{8}')
              THEN try_strptime(substr(s.source_file_name, 25, 8), '%Y%m%d')::DATE END AS file_date,
         s.source_file_name, v.value AS subject_status
  FROM status_values v
  JOIN status_subjects s
    ON v.source_file_rec_id = s.source_file_rec_id AND v.origin_rec_id = s.origin_rec_id
  WHERE v.attribute_name = 'SUBJECT_STATUS' AND v.value IS NOT NULL
)
SELECT *, previous_status IS NULL OR previous_status <> subject_status AS changed
FROM (SELECT *, lag(subject_status) OVER (PARTITION BY screening_number
                                          ORDER BY file_date, source_file_name, subject_status)
                AS previous_status
      FROM rows WHERE file_date IS NOT NULL AND screening_number IS NOT NULL)
