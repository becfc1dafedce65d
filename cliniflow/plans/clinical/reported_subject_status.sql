-- Reported subject statuses of study RX40917: status attribute rows paired with subject rows.
SELECT s.screening_number, s.patient_number, s.site_number, s.site_name,
       v.value AS subject_status, s.source_file_name,
       CASE WHEN regexp_full_match(substr(s.source_file_name, 25, 8), '[0-9]{8}')
            THEN try_strptime(substr(s.source_file_name, 25, 8), '%Y%m%d')::DATE END AS file_date
FROM status_values v
JOIN status_subjects s
  ON v.source_file_rec_id = s.source_file_rec_id AND v.origin_rec_id = s.origin_rec_id
WHERE v.attribute_name = 'SUBJECT_STATUS' AND contains(s.source_file_name, 'RX40917')
