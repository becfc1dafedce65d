-- Latest visit per screening number of study RX40917 and the status it implies.
WITH numbers AS (
  SELECT DISTINCT p.screening_number, p.patient_rec_id
  FROM trial_patients p JOIN trial_studies s ON p.study_rec_id = s.study_rec_id
  WHERE s.study_id = 'RX40917' AND p.screening_number IS NOT NULL
), ranked AS (
  SELECT n.screening_number, v.visit_id, v.visit_name, v.visit_date,
         row_number() OVER (PARTITION BY n.screening_number
                            ORDER BY v.visit_date DESC NULLS LAST, v.visit_id DESC NULLS LAST) AS rn
  FROM numbers n LEFT JOIN patient_visits v ON n.patient_rec_id = v.patient_rec_id
)
SELECT screening_number, visit_id, visit_name, visit_date,
       CASE WHEN visit_name IN ('Screen Failure', 'Screening', 'Re-Screened') THEN visit_name
            WHEN visit_name = 'Randomization Visit' THEN 'Randomized'
            ELSE 'OTHER' END AS derived_status
FROM ranked WHERE rn = 1
