-- Latest tox-scanner scan (greatest slide id) of each slide barcode.
SELECT barcode, slide_id, slide_path, scan_date FROM (
  SELECT barcode_label_barcode_text AS barcode, slide_id, slide_path, scan_date,
         row_number() OVER (PARTITION BY barcode_label_barcode_text ORDER BY slide_id DESC) AS rn
  FROM scanned_slides
  WHERE starts_with(slide_path, 'NDP_tox_path') AND barcode_label_barcode_text IS NOT NULL
) WHERE rn = 1
