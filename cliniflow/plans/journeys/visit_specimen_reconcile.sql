-- Visits and lab collections of study RX40917 side by side, per subject and day.
WITH lab AS (
  SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d') AS f
  FROM lab_containers
), rows AS (
  SELECT p.screening_number, v.visit_date AS day, v.visit_name, NULL AS specimen, 1 AS side
  FROM trial_patients p JOIN trial_studies s USING (study_rec_id)
  JOIN patient_visits v USING (patient_rec_id) WHERE s.study_id = 'RX40917'
  UNION ALL
  SELECT regexp_replace(screening_number, '\.0+$', ''),
         CASE WHEN regexp_full_match(specimen_collection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(specimen_collection_date, '%Y-%m-%d')::DATE END, NULL,
         regexp_replace(accession_number, '\.0+$', '')
           || CASE WHEN length(container_number) = 1 THEN '0' ELSE '' END || container_number, 2
  FROM lab WHERE f = (SELECT max(f) FROM lab)
)
SELECT screening_number, day,
       coalesce(list_sort(list(DISTINCT visit_name) FILTER (visit_name IS NOT NULL)), []) AS visit_names,
       count(DISTINCT specimen) AS containers,
       CASE WHEN min(side) < max(side) THEN 'matched'
            WHEN max(side) = 1 THEN 'visit_without_specimen'
            ELSE 'specimen_without_visit' END AS finding
FROM rows WHERE screening_number IS NOT NULL AND day IS NOT NULL
GROUP BY screening_number, day
