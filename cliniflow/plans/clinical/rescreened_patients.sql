-- Screening numbers carried by two or more patient records of one study.
SELECT s.study_id, p.screening_number, list_sort(list(p.patient_rec_id)) AS patient_rec_ids,
       count(*) AS records
FROM trial_patients p JOIN trial_studies s ON p.study_rec_id = s.study_rec_id
WHERE p.screening_number IS NOT NULL
GROUP BY s.study_id, p.screening_number
HAVING count(*) >= 2
