-- Visits keyed more than once under different visit ids.
SELECT patient_rec_id, visit_name, visit_date, list_sort(list(visit_id)) AS visit_ids,
       count(*) AS copies
FROM patient_visits
GROUP BY patient_rec_id, visit_name, visit_date
HAVING count(*) >= 2
