-- Latest tox scan of every barcode, numbered from the newest day down and by barcode within a day.
WITH latest AS (
  SELECT barcode_label_barcode_text AS barcode, slide_id, slide_path, scan_date::DATE AS scan_day
  FROM scanned_slides
  WHERE starts_with(slide_path, 'NDP_tox_path') AND barcode_label_barcode_text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY barcode_label_barcode_text ORDER BY slide_id DESC) = 1)
SELECT *, row_number() OVER (ORDER BY scan_day DESC NULLS LAST, barcode) - 1 AS position FROM latest
