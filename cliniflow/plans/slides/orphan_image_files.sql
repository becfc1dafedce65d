-- Catalogued image files that no scanned slide points to.
WITH cat AS (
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
SELECT path, size_bytes FROM cat
WHERE relative_path NOT IN (SELECT slide_path FROM scanned_slides)
