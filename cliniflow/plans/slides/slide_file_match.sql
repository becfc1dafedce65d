-- New scans paired with their image files on the slide share.
WITH delta AS (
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
), cat AS (
WITH f AS (
  SELECT path, string_split(path, '/')[-1] AS file_name, size_bytes, modified_at
  FROM share_files WHERE share = 'slides'
), e AS (
  SELECT *, CASE WHEN contains(file_name, '.') THEN '.' || string_split(file_name, '.')[-1]
                 ELSE '' END AS extension
  FROM f
)
SELECT path,
       CASE WHEN starts_with(path, '/mnt/pathshare/scanner_out/ndp/')
            THEN substr(path, length('/mnt/pathshare/scanner_out/ndp/') + 1) ELSE path END
         AS relative_path,
       file_name, extension, split_part(file_name, '.', 1) AS stem, size_bytes, modified_at
FROM e
WHERE extension IN ('.svs', '.tif', '.ndpi', '.vms', '.vmu', '.scn', '.mrxs', '.tiff',
                    '.svslide', '.bif')
)
SELECT d.barcode, d.slide_id, d.scan_date, c.path, c.size_bytes
FROM delta d JOIN cat c ON c.relative_path = d.slide_path
