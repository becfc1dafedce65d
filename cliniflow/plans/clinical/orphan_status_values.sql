-- Attribute rows of status files without a subject row.
SELECT v.flex_rec_id, v.source_file_rec_id, v.origin_rec_id, v.attribute_name, v.value
FROM status_values v
WHERE NOT EXISTS (SELECT 1 FROM status_subjects s
                  WHERE s.source_file_rec_id = v.source_file_rec_id
                    AND s.origin_rec_id = v.origin_rec_id)
