-- Sample dashboard of study RX40917 (as_of 2023-01-03): patients, visits, lab containers and
-- repository lineages in one 69-column table.
WITH clin AS (
  WITH base AS (
    SELECT s.study_id, s.therapeutic_area, s.full_title, s.molecule_name, p.*
    FROM trial_patients p JOIN trial_studies s ON p.study_rec_id = s.study_rec_id
    WHERE s.study_id = 'RX40917'
  ), reported AS (
    SELECT s.screening_number, v.value, s.source_file_name
    FROM status_values v
    JOIN status_subjects s
      ON v.source_file_rec_id = s.source_file_rec_id AND v.origin_rec_id = s.origin_rec_id
    WHERE v.attribute_name = 'SUBJECT_STATUS' AND contains(s.source_file_name, 'RX40917')
  ), ranked AS (
    SELECT b.screening_number, v.visit_name,
           row_number() OVER (PARTITION BY b.screening_number
                              ORDER BY v.visit_date DESC NULLS LAST, v.visit_id DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT screening_number, patient_rec_id FROM base
          WHERE screening_number IS NOT NULL) b
    LEFT JOIN patient_visits v ON b.patient_rec_id = v.patient_rec_id
  ), derived AS (
    SELECT screening_number,
           CASE WHEN visit_name IN ('Screen Failure', 'Screening', 'Re-Screened') THEN visit_name
                WHEN visit_name = 'Randomization Visit' THEN 'Randomized'
                ELSE 'OTHER' END AS derived_status
    FROM ranked WHERE rn = 1
  ), status AS (
    SELECT d.screening_number,
           coalesce(r.value, d.derived_status) AS subject_status,
           r.source_file_name
    FROM reported r FULL OUTER JOIN derived d ON r.screening_number = d.screening_number
    WHERE d.screening_number IS NOT NULL
  )
  SELECT b.study_id, b.therapeutic_area, b.full_title, b.molecule_name, b.screening_number,
         b.patient_number, b.arm_name, b.cohort_name, b.indication, b.gender, b.dob,
         b.site_number, b.site_name, b.site_country, b.principal_investigator,
         st.subject_status, coalesce(st.source_file_name, 'gCORE_DI_MDH') AS file_name,
         coalesce(CASE WHEN regexp_full_match(substr(st.source_file_name, 25, 8), '[0-9]{8}')
                       THEN try_strptime(substr(st.source_file_name, 25, 8), '%Y%m%d')::DATE END,
                  DATE '2023-01-02') AS file_date
  FROM base b LEFT JOIN status st ON b.screening_number = st.screening_number
), vis AS (
  SELECT p.screening_number, v.visit_name, v.visit_date
  FROM trial_patients p
  JOIN trial_studies s ON p.study_rec_id = s.study_rec_id
  LEFT JOIN patient_visits v ON p.patient_rec_id = v.patient_rec_id
  WHERE s.study_id = 'RX40917'
), lab AS (
  WITH t AS (
    SELECT *, CASE WHEN contains(file_name, '_')
                    AND regexp_full_match(split_part(string_split(file_name, '_')[-1], '.', 1), '[0-9]{8}')
                   THEN try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d')::DATE
              END AS file_date
    FROM lab_containers
  )
  SELECT file_name, file_date,
         regexp_replace(patient_id, '\.0+$', '') AS patient_id,
         regexp_replace(screening_number, '\.0+$', '') AS screening_number,
         regexp_replace(accession_number, '\.0+$', '') AS accession_number,
         container_number,
         regexp_replace(container_barcode, '\.0+$', '') AS container_barcode,
         replace(protocol_visit_code, '*', '') AS protocol_visit_code,
         replace(visit_description, '*', '') AS visit_description,
         visit_datetime, specimen_collection_date, specimen_collection_time, container_receipt_date,
         smart_specimen_class, smart_specimen_class_description, smart_specimen_status,
         shipped_to_location_organization_name, shipped_on_datetime,
         regexp_replace(accession_number, '\.0+$', '')
           || CASE WHEN length(container_number) = 1 THEN '0' || container_number
                   ELSE container_number END AS specimen_id
  FROM t WHERE file_date = (SELECT max(file_date) FROM t)
), repo AS (
  WITH t AS (
    SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d')::DATE AS file_date
    FROM repository_samples
  )
  SELECT file_name, file_date, visit_name,
         regexp_replace(enrollmentnum, '\.0+$', '') AS enrollment_number,
         regexp_replace(screeningnum, '\.0+$', '') AS screening_number,
         sampleid AS sample_id, external_barcode, parent_external_barcode,
         sampletype AS sample_type, samplestatus AS sample_status,
         firstcustodialdepartment AS received_by, first_received_date AS received_date, location
  FROM t WHERE file_date = (SELECT max(file_date) FROM t)
), typed AS (
  SELECT *, CASE sample_type WHEN 'Nasal Swab' THEN 3 WHEN 'Serum' THEN 2
                             WHEN 'Bronchosorption' THEN 2 WHEN 'Blood' THEN 1
                             WHEN 'Epithelial Brushing' THEN 1 WHEN 'Urine' THEN 1
                             WHEN 'Endobronchial Biopsy' THEN 1 END AS depth
  FROM repo
), l1 AS (SELECT * FROM typed WHERE depth IS NOT NULL AND parent_external_barcode IS NULL),
l2 AS (SELECT * FROM typed WHERE depth >= 2 AND parent_external_barcode IS NOT NULL
                             AND (depth = 3 OR external_barcode IS NOT NULL)),
l3 AS (SELECT * FROM typed WHERE depth = 3 AND parent_external_barcode IS NOT NULL),
lineage AS (
  SELECT l1.visit_name AS level1_visit_name, l1.enrollment_number AS level1_enrollment_number, l1.screening_number AS level1_screening_number, l1.sample_id AS level1_sample_id, l1.external_barcode AS level1_barcode, l1.parent_external_barcode AS level1_parent_barcode, l1.sample_type AS level1_sample_type, l1.sample_status AS level1_status, l1.received_by AS level1_received_by, l1.received_date AS level1_received_date, l1.location AS level1_location, l1.file_name AS level1_file_name, l1.file_date AS level1_file_date,
         l2.sample_id AS level2_sample_id, l2.external_barcode AS level2_barcode, l2.parent_external_barcode AS level2_parent_barcode, l2.sample_type AS level2_sample_type, l2.sample_status AS level2_status, l2.received_by AS level2_received_by, l2.received_date AS level2_received_date, l2.location AS level2_location,
         l3.sample_id AS level3_sample_id, l3.external_barcode AS level3_barcode, l3.parent_external_barcode AS level3_parent_barcode, l3.sample_type AS level3_sample_type, l3.sample_status AS level3_status, l3.received_by AS level3_received_by, l3.received_date AS level3_received_date, l3.location AS level3_location
  FROM l1
  LEFT JOIN l2 ON l2.sample_type = l1.sample_type AND l2.parent_external_barcode = l1.external_barcode
  LEFT JOIN l3 ON l3.sample_type = l2.sample_type AND l3.parent_external_barcode = l2.external_barcode
), labp AS (
  SELECT file_name AS lab_file_name, file_date AS lab_file_date, patient_id AS lab_patient_id, screening_number AS lab_screening_number, accession_number AS lab_accession_number, container_number AS lab_container_number, container_barcode AS lab_container_barcode, protocol_visit_code AS lab_protocol_visit_code, visit_description AS lab_visit_description, visit_datetime AS lab_visit_datetime, specimen_collection_date AS lab_specimen_collection_date, specimen_collection_time AS lab_specimen_collection_time, container_receipt_date AS lab_container_receipt_date, smart_specimen_class AS lab_smart_specimen_class, smart_specimen_class_description AS lab_smart_specimen_class_description, smart_specimen_status AS lab_smart_specimen_status, shipped_to_location_organization_name AS lab_shipped_to_location_organization_name, shipped_on_datetime AS lab_shipped_on_datetime,
         CASE WHEN length(container_number) = 1 THEN '0' || container_number
              ELSE container_number END AS lab_container_number_padded,
         specimen_id AS lab_specimen_id
  FROM lab
), specimens AS (
  SELECT * FROM labp FULL OUTER JOIN lineage ON labp.lab_specimen_id = lineage.level1_barcode
), stacked AS (
  SELECT screening_number AS visit_number, visit_name AS clin_visit_name,
         visit_date AS clin_visit_date FROM vis
  UNION ALL BY NAME
  SELECT * FROM specimens
), keyed AS (
  SELECT *, coalesce(visit_number, lab_screening_number, level1_screening_number,
                     'screening_number_not_found') AS number
  FROM stacked
), clinp AS (
  SELECT study_id AS clin_study_id, therapeutic_area AS clin_therapeutic_area, full_title AS clin_full_title, molecule_name AS clin_molecule_name, screening_number AS clin_screening_number, patient_number AS clin_patient_number, arm_name AS clin_arm_name, cohort_name AS clin_cohort_name, indication AS clin_indication, gender AS clin_gender, dob AS clin_dob, site_number AS clin_site_number, site_name AS clin_site_name, site_country AS clin_site_country, principal_investigator AS clin_principal_investigator, subject_status AS clin_subject_status, file_name AS clin_file_name, file_date AS clin_file_date FROM clin
)
SELECT clin_study_id, clin_therapeutic_area, clin_full_title, clin_molecule_name, clin_screening_number, clin_patient_number, clin_arm_name, clin_cohort_name, clin_indication, clin_gender, clin_dob, clin_site_number, clin_site_name, clin_site_country, clin_principal_investigator, clin_subject_status, clin_file_name, clin_file_date, clin_visit_name, clin_visit_date,
       lab_file_name, lab_file_date, lab_patient_id, lab_screening_number, lab_accession_number, lab_container_number, lab_container_barcode, lab_protocol_visit_code, lab_visit_description, lab_visit_datetime, lab_specimen_collection_date, lab_specimen_collection_time, lab_container_receipt_date, lab_smart_specimen_class, lab_smart_specimen_class_description, lab_smart_specimen_status, lab_shipped_to_location_organization_name, lab_shipped_on_datetime, lab_container_number_padded, lab_specimen_id,
       level1_sample_type, level1_visit_name, level1_enrollment_number, level1_screening_number, level1_sample_id, level1_barcode, level1_parent_barcode, level1_status, level1_received_by, level1_received_date, level1_location, level1_file_name, level1_file_date,
       level2_sample_id, level2_barcode, level2_parent_barcode, level2_sample_type, level2_status, level2_received_by, level2_received_date, level2_location, level3_sample_id, level3_barcode, level3_parent_barcode, level3_sample_type, level3_status, level3_received_by, level3_received_date, level3_location
FROM clinp FULL OUTER JOIN keyed
  ON clinp.clin_screening_number = keyed.number AND keyed.number <> 'screening_number_not_found'
