-- Scan counts, period and date anomalies per slide barcode.
WITH s AS (
  SELECT *, first_value(scan_date) OVER (PARTITION BY barcode_label_barcode_text
                                         ORDER BY slide_id DESC) AS latest_scan
  FROM scanned_slides WHERE barcode_label_barcode_text IS NOT NULL
)
SELECT barcode_label_barcode_text AS barcode, count(*) AS scans,
       count(DISTINCT slide_path) AS paths, min(scan_date) AS first_scan,
       max(scan_date) AS last_scan, max(slide_id) AS latest_slide_id,
       any_value(latest_scan) IS NULL OR any_value(latest_scan) < max(scan_date) AS out_of_order
FROM s GROUP BY barcode_label_barcode_text
