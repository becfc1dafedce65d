-- Exactly repeated lab rows with their number of copies.
SELECT file_name, accession_number, container_number, container_barcode, count(*) AS copies
FROM lab_containers
GROUP BY file_name, patient_id, screening_number, accession_number, container_number,
         container_barcode, protocol_visit_code, visit_description, visit_datetime,
         specimen_collection_date, specimen_collection_time, container_receipt_date,
         smart_specimen_class, smart_specimen_class_description, smart_specimen_status,
         shipped_to_location_organization_name, shipped_on_datetime
HAVING count(*) >= 2
