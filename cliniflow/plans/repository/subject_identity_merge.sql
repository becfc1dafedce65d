-- Connected groups of subject identifiers linked by co-occurrence on a source row.
WITH RECURSIVE ids AS (
  SELECT CASE WHEN patient_id IS NOT NULL THEN 'lab_patient:' || regexp_replace(patient_id, '\.0+$', '') END AS a,
         CASE WHEN screening_number IS NOT NULL THEN 'screening:' || regexp_replace(screening_number, '\.0+$', '') END AS b
  FROM lab_containers
  UNION ALL
  SELECT CASE WHEN enrollmentnum IS NOT NULL THEN 'enrollment:' || regexp_replace(enrollmentnum, '\.0+$', '') END,
         CASE WHEN screeningnum IS NOT NULL THEN 'screening:' || regexp_replace(screeningnum, '\.0+$', '') END
  FROM repository_samples
  UNION ALL
  SELECT CASE WHEN patient_id IS NOT NULL THEN 'lab_patient:' || regexp_replace(patient_id, '\.0+$', '') END,
         CASE WHEN screening_id IS NOT NULL THEN 'screening:' || regexp_replace(screening_id, '\.0+$', '') END
  FROM assay_panels
), edges AS (
  SELECT DISTINCT coalesce(a, b) AS a, coalesce(b, a) AS b FROM ids WHERE a IS NOT NULL OR b IS NOT NULL
), sym AS (
  SELECT a, b FROM edges UNION SELECT b, a FROM edges UNION SELECT a, a FROM edges
  UNION SELECT b, b FROM edges
), reach(node, other) AS (
  SELECT a, b FROM sym
  UNION
  SELECT r.node, s.b FROM reach r JOIN sym s ON s.a = r.other
)
SELECT split_part(node, ':', 1) AS id_kind, substr(node, strpos(node, ':') + 1) AS id_value,
       min(other) AS component
FROM reach GROUP BY node
