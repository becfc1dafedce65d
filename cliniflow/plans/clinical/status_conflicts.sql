-- Newest reported status versus latest-visit status, study RX40917.
WITH reported AS (
  SELECT s.screening_number, v.value AS subject_status, s.source_file_name,
         CASE WHEN regexp_full_match(substr(s.source_file_name, 25, 8), '[0-9]{8}')
              THEN try_strptime(substr(s.source_file_name, 25, 8), '%Y%m%d')::DATE END AS file_date
  FROM status_values v
  JOIN status_subjects s
    ON v.source_file_rec_id = s.source_file_rec_id AND v.origin_rec_id = s.origin_rec_id
  WHERE v.attribute_name = 'SUBJECT_STATUS' AND contains(s.source_file_name, 'RX40917')
    AND s.screening_number IS NOT NULL AND v.value IS NOT NULL
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY screening_number
                                 ORDER BY file_date DESC NULLS LAST, source_file_name DESC,
                                          subject_status DESC) AS rn
    FROM reported) WHERE rn = 1
), numbers AS (
  SELECT DISTINCT p.screening_number, p.patient_rec_id
  FROM trial_patients p JOIN trial_studies s ON p.study_rec_id = s.study_rec_id
  WHERE s.study_id = 'RX40917' AND p.screening_number IS NOT NULL
), ranked AS (
  SELECT n.screening_number, v.visit_name,
         row_number() OVER (PARTITION BY n.screening_number
                            ORDER BY v.visit_date DESC NULLS LAST, v.visit_id DESC NULLS LAST) AS rn
  FROM numbers n LEFT JOIN patient_visits v ON n.patient_rec_id = v.patient_rec_id
), derived AS (
  SELECT screening_number,
         CASE WHEN visit_name IN ('Screen Failure', 'Screening', 'Re-Screened') THEN visit_name
              WHEN visit_name = 'Randomization Visit' THEN 'Randomized'
              ELSE 'OTHER' END AS derived_status
  FROM ranked WHERE rn = 1
)
SELECT n.screening_number, n.subject_status AS reported_status, d.derived_status,
       n.source_file_name
FROM newest n JOIN derived d ON n.screening_number = d.screening_number
WHERE d.derived_status <> 'OTHER'
  AND lower(regexp_replace(n.subject_status, '^\s+|\s+$', '', 'g')) <> lower(d.derived_status)
