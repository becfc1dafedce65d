-- Subjects per study and site, by how far their enrolment has come.
WITH records AS (
  SELECT s.study_id, p.*, coalesce(p.screening_number, 'record ' || p.patient_rec_id) AS subject
  FROM trial_patients p
  JOIN (SELECT DISTINCT study_rec_id, study_id FROM trial_studies) s USING (study_rec_id)
), states AS (
  SELECT study_id, site_number, subject,
         CASE WHEN count(patient_number) > 0 THEN 'randomized'
              WHEN bool_or(patient_rec_id IN (SELECT patient_rec_id FROM patient_visits
                                              WHERE visit_name = 'Screen Failure')) THEN 'failed'
              ELSE 'open' END AS state
  FROM records GROUP BY ALL
), last_visits AS (
  SELECT study_id, site_number, max(visit_date) AS last_visit_date
  FROM records LEFT JOIN patient_visits USING (patient_rec_id) GROUP BY ALL
)
SELECT study_id, s.site_number, count(*) AS subjects,
       count(*) FILTER (state = 'randomized') AS randomized,
       count(*) FILTER (state = 'failed') AS screen_failed,
       count(*) FILTER (state = 'open') AS in_screening, any_value(last_visit_date) AS last_visit_date
FROM states s JOIN last_visits v
  USING (study_id) WHERE s.site_number IS NOT DISTINCT FROM v.site_number
GROUP BY study_id, s.site_number
