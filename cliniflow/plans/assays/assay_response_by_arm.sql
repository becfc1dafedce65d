-- Mean change of every assay from baseline, per treatment arm and visit of study RX40917.
WITH cells AS (
  UNPIVOT (SELECT * EXCLUDE (file_name, hgx_identifier, sample_id, patient_id, protocol_site)
           FROM assay_panels WHERE study_id = 'RX40917')
  ON COLUMNS(* EXCLUDE (study_id, screening_id, visit_code)) INTO NAME assay VALUE cell
), means AS (
  SELECT screening_id, assay, visit_code,
         avg(CASE WHEN regexp_full_match(trim(cell, E' \t\n\r'), '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN trim(cell, E' \t\n\r')::DOUBLE END) AS mean
  FROM cells WHERE screening_id IS NOT NULL GROUP BY ALL
), arms AS (
  SELECT screening_number, arg_max_null(arm_name, patient_rec_id) AS arm_name
  FROM trial_patients WHERE study_rec_id IN (SELECT study_rec_id FROM trial_studies
                                             WHERE study_id = 'RX40917')
  GROUP BY ALL
), changes AS (
  SELECT a.arm_name, m.assay, m.visit_code, m.mean, coalesce(d.mean, s.mean) AS baseline
  FROM means m JOIN arms a ON a.screening_number = m.screening_id
  LEFT JOIN means d ON d.screening_id = m.screening_id AND d.assay = m.assay AND d.visit_code = 'D1'
  LEFT JOIN means s ON s.screening_id = m.screening_id AND s.assay = m.assay AND s.visit_code = 'SCR'
  WHERE m.visit_code NOT IN ('D1', 'SCR') AND m.mean IS NOT NULL
)
SELECT arm_name, assay, visit_code, count(*) AS subjects, avg(baseline) AS mean_baseline,
       avg(mean - baseline) AS mean_change
FROM changes WHERE arm_name IS NOT NULL AND baseline IS NOT NULL GROUP BY ALL
