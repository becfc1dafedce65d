-- One row per reported assay cell; rows without results keep one anchor row.
WITH cells AS (
  SELECT file_name, hgx_identifier, study_id, sample_id, patient_id, screening_id, protocol_site,
         visit_code, assay, assay_result
  FROM assay_panels
  UNPIVOT INCLUDE NULLS (assay_result FOR assay IN (
    il6, il8, il13, tnfa, ifng, crp, periostin, eotaxin3, ige_total, tarc, ferritin, ddimer,
    kx_conc, ada_titer, nab_result, cd4_count, cd8_count, eos_count, neut_count, viral_load,
    spo2_min, fev1_pct, ldh, procalcitonin))
), reported AS (
  SELECT * FROM cells WHERE assay_result IS NOT NULL AND assay_result <> ''
)
SELECT * FROM reported
UNION ALL
SELECT file_name, hgx_identifier, study_id, sample_id, patient_id, screening_id, protocol_site,
       visit_code, NULL, NULL
FROM assay_panels a
WHERE coalesce(il6, '') = '' AND coalesce(il8, '') = '' AND coalesce(il13, '') = ''
  AND coalesce(tnfa, '') = '' AND coalesce(ifng, '') = '' AND coalesce(crp, '') = ''
  AND coalesce(periostin, '') = '' AND coalesce(eotaxin3, '') = ''
  AND coalesce(ige_total, '') = '' AND coalesce(tarc, '') = '' AND coalesce(ferritin, '') = ''
  AND coalesce(ddimer, '') = '' AND coalesce(kx_conc, '') = '' AND coalesce(ada_titer, '') = ''
  AND coalesce(nab_result, '') = '' AND coalesce(cd4_count, '') = ''
  AND coalesce(cd8_count, '') = '' AND coalesce(eos_count, '') = ''
  AND coalesce(neut_count, '') = '' AND coalesce(viral_load, '') = ''
  AND coalesce(spo2_min, '') = '' AND coalesce(fev1_pct, '') = '' AND coalesce(ldh, '') = ''
  AND coalesce(procalcitonin, '') = ''
