-- Newest tissue export of study RX40917, renamed and typed.
WITH t AS (
  SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d')::DATE AS file_date
  FROM tissue_biopsies
)
SELECT study_id, subject_name AS enrollment_id, study_event_data_oid AS visit_kit_type,
       regexp_replace(tisbiop_rrefid, '\.0+$', '') AS specimen_id,
       tisbiop_tisbid AS surgical_path_id, tisbiop_tumtyp AS tumor_type,
       tisbiop_loc AS lesion_site, tisbiop_locbio AS harvest_location,
       tisbiop_sampp AS preparation_type, tisbiop_srosmp AS collection_method,
       coalesce(try_strptime(tisbiop_sampd, '%Y-%m-%dT%H:%M:%S'),
                try_strptime(tisbiop_sampd, '%d %b %Y')) AS collect_datetime,
       'Tissue' AS specimen_type
FROM t WHERE file_date = (SELECT max(file_date) FROM t) AND study_id = 'RX40917'
