-- Latest tox scans on or after 2022-12-29 (as_of 2022-12-31 minus two days).
SELECT barcode, slide_id, scan_date FROM (
SELECT barcode, slide_id, slide_path, scan_date FROM (
  SELECT barcode_label_barcode_text AS barcode, slide_id, slide_path, scan_date,
         row_number() OVER (PARTITION BY barcode_label_barcode_text ORDER BY slide_id DESC) AS rn
  FROM scanned_slides
  WHERE starts_with(slide_path, 'NDP_tox_path') AND barcode_label_barcode_text IS NOT NULL
) WHERE rn = 1
) WHERE scan_date >= TIMESTAMP '2022-12-29 00:00:00'
