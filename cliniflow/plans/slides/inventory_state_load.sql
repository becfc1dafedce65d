-- Typed rows of the published slide inventory.
SELECT file_path, barcode, slide_type, block_, request, group_, animal, species, treatment,
       dosage, tissue_type_name, pathologist,
       CASE WHEN regexp_full_match(scan_date, '[0-9]+') AND length(scan_date) < 10
            THEN (DATE '1899-12-30' + CAST(scan_date AS INTEGER))::TIMESTAMP
            ELSE try_strptime(scan_date, '%Y-%m-%d %H:%M:%S') END AS scan_date,
       study, file_extension, gsv_url, TRY_CAST(size AS BIGINT) AS size, max_magnification
FROM inventory_sheet
