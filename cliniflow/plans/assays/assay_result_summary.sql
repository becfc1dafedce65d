-- Per assay: non-blank and numeric cells, with the range and mean of the numbers.
WITH cells AS (
  SELECT assay, v FROM assay_panels
  UNPIVOT INCLUDE NULLS (v FOR assay IN (
    il6, il8, il13, tnfa, ifng, crp, periostin, eotaxin3, ige_total, tarc, ferritin, ddimer,
    kx_conc, ada_titer, nab_result, cd4_count, cd8_count, eos_count, neut_count, viral_load,
    spo2_min, fev1_pct, ldh, procalcitonin))
), n AS (
  SELECT assay, v,
         CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN regexp_replace(v, '^\s+|\s+$', '', 'g')::DOUBLE END AS x
  FROM cells
)
SELECT assay, count(*) FILTER (WHERE v IS NOT NULL AND v <> '') AS non_blank, count(x) AS numeric,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM n GROUP BY assay
