-- Everything recorded about each subject of study RX40917, numbered in order.
WITH lab AS (
  SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d') AS f
  FROM lab_containers
), tissue AS (
  SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d') AS f
  FROM tissue_biopsies
), events AS (
  SELECT p.screening_number, v.visit_date AS event_date, 1 AS o, 'visit' AS kind,
         v.visit_name AS detail
  FROM trial_patients p JOIN trial_studies s USING (study_rec_id)
  JOIN patient_visits v USING (patient_rec_id) WHERE s.study_id = 'RX40917'
  UNION
  SELECT s.screening_number,
         CASE WHEN regexp_full_match(substr(s.source_file_name, 25, 8), '[0-9]{8}')
              THEN try_strptime(substr(s.source_file_name, 25, 8), '%Y%m%d')::DATE END,
         2, 'status', v.value
  FROM status_values v JOIN status_subjects s USING (source_file_rec_id, origin_rec_id)
  WHERE v.attribute_name = 'SUBJECT_STATUS' AND contains(s.source_file_name, 'RX40917')
  UNION
  SELECT regexp_replace(screening_number, '\.0+$', ''),
         CASE WHEN regexp_full_match(specimen_collection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(specimen_collection_date, '%Y-%m-%d')::DATE END,
         3, 'collection',
         regexp_replace(accession_number, '\.0+$', '')
           || CASE WHEN length(container_number) = 1 THEN '0' ELSE '' END || container_number
  FROM lab WHERE f = (SELECT max(f) FROM lab)
  UNION
  SELECT subject_name, coalesce(try_strptime(tisbiop_sampd, '%Y-%m-%dT%H:%M:%S'),
                                try_strptime(tisbiop_sampd, '%d %b %Y'))::DATE,
         4, 'tissue', regexp_replace(tisbiop_rrefid, '\.0+$', '')
  FROM tissue WHERE f = (SELECT max(f) FROM tissue) AND study_id = 'RX40917'
)
SELECT screening_number, row_number() OVER (PARTITION BY screening_number
         ORDER BY event_date, o, detail NULLS FIRST) AS event_number, event_date, kind, detail
FROM events WHERE screening_number IS NOT NULL AND event_date IS NOT NULL
