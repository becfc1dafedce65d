-- Latest tox scans whose image file is not on the slide share.
WITH latest AS (
SELECT barcode, slide_id, slide_path, scan_date FROM (
  SELECT barcode_label_barcode_text AS barcode, slide_id, slide_path, scan_date,
         row_number() OVER (PARTITION BY barcode_label_barcode_text ORDER BY slide_id DESC) AS rn
  FROM scanned_slides
  WHERE starts_with(slide_path, 'NDP_tox_path') AND barcode_label_barcode_text IS NOT NULL
) WHERE rn = 1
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
SELECT barcode, slide_id, slide_path FROM latest
WHERE slide_path NOT IN (SELECT relative_path FROM cat)
