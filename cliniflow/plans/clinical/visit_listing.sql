-- Every visit of every patient of study RX40917.
SELECT p.screening_number, v.visit_name, v.visit_date
FROM trial_patients p
JOIN trial_studies s ON p.study_rec_id = s.study_rec_id
LEFT JOIN patient_visits v ON p.patient_rec_id = v.patient_rec_id
WHERE s.study_id = 'RX40917'
ORDER BY p.screening_number NULLS FIRST, v.visit_date NULLS FIRST
