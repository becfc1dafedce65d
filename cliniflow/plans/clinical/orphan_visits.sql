-- Visits pointing at no patient record.
SELECT v.visit_id, v.patient_rec_id, v.visit_name, v.visit_date, v.entered_at
FROM patient_visits v
WHERE NOT EXISTS (SELECT 1 FROM trial_patients p WHERE p.patient_rec_id = v.patient_rec_id)
