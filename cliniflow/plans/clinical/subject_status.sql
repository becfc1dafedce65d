-- Subject-status table of study RX40917 with as_of 2023-01-03.
WITH base AS (
  SELECT s.study_id, s.therapeutic_area, s.full_title, s.molecule_name, p.*
  FROM trial_patients p JOIN trial_studies s ON p.study_rec_id = s.study_rec_id
  WHERE s.study_id = 'RX40917'
), reported AS (
  SELECT s.screening_number, v.value, s.source_file_name
  FROM status_values v
  JOIN status_subjects s
    ON v.source_file_rec_id = s.source_file_rec_id AND v.origin_rec_id = s.origin_rec_id
  WHERE v.attribute_name = 'SUBJECT_STATUS' AND contains(s.source_file_name, 'RX40917')
), ranked AS (
  SELECT b.screening_number, v.visit_name,
         row_number() OVER (PARTITION BY b.screening_number
                            ORDER BY v.visit_date DESC NULLS LAST, v.visit_id DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT screening_number, patient_rec_id FROM base
        WHERE screening_number IS NOT NULL) b
  LEFT JOIN patient_visits v ON b.patient_rec_id = v.patient_rec_id
), derived AS (
  SELECT screening_number,
         CASE WHEN visit_name IN ('Screen Failure', 'Screening', 'Re-Screened') THEN visit_name
              WHEN visit_name = 'Randomization Visit' THEN 'Randomized'
              ELSE 'OTHER' END AS derived_status
  FROM ranked WHERE rn = 1
), status AS (
  SELECT d.screening_number,
         coalesce(r.value, d.derived_status) AS subject_status,
         r.source_file_name
  FROM reported r FULL OUTER JOIN derived d ON r.screening_number = d.screening_number
  WHERE d.screening_number IS NOT NULL
)
SELECT b.study_id, b.therapeutic_area, b.full_title, b.molecule_name, b.screening_number,
       b.patient_number, b.arm_name, b.cohort_name, b.indication, b.gender, b.dob,
       b.site_number, b.site_name, b.site_country, b.principal_investigator,
       st.subject_status, coalesce(st.source_file_name, 'gCORE_DI_MDH') AS file_name,
       coalesce(CASE WHEN regexp_full_match(substr(st.source_file_name, 25, 8), '[0-9]{8}')
                     THEN try_strptime(substr(st.source_file_name, 25, 8), '%Y%m%d')::DATE END,
                DATE '2023-01-02') AS file_date
FROM base b LEFT JOIN status st ON b.screening_number = st.screening_number
ORDER BY b.screening_number NULLS FIRST
