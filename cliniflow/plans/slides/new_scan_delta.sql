-- Latest scans whose (barcode, scan date) is not yet in the slide inventory.
WITH latest AS (
SELECT barcode, slide_id, slide_path, scan_date FROM (
  SELECT barcode_label_barcode_text AS barcode, slide_id, slide_path, scan_date,
         row_number() OVER (PARTITION BY barcode_label_barcode_text ORDER BY slide_id DESC) AS rn
  FROM scanned_slides
  WHERE starts_with(slide_path, 'NDP_tox_path') AND barcode_label_barcode_text IS NOT NULL
) WHERE rn = 1
), prior AS (
SELECT file_path, barcode, slide_type, block_, request, group_, animal, species, treatment,
       dosage, tissue_type_name, pathologist,
       CASE WHEN regexp_full_match(scan_date, '[0-9]+') AND length(scan_date) < 10
            THEN (DATE '1899-12-30' + CAST(scan_date AS INTEGER))::TIMESTAMP
            ELSE try_strptime(scan_date, '%Y-%m-%d %H:%M:%S') END AS scan_date,
       study, file_extension, gsv_url, TRY_CAST(size AS BIGINT) AS size, max_magnification
FROM inventory_sheet
)
SELECT * FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM prior p WHERE p.barcode = l.barcode
                                          AND p.scan_date IS NOT DISTINCT FROM l.scan_date)
