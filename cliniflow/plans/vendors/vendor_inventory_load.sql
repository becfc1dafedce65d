-- Newest file of every vendor dataset under canonical column names.
WITH RECURSIVE newest AS (
  SELECT file_id, dataset, file_date, labels,
         list_filter(coalesce(renames, []),
                     lambda r: r.old_name IS NOT NULL AND r.new_name IS NOT NULL) AS renames
  FROM vendor_files
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY file_date DESC, file_id DESC) = 1
), renamed AS (
  SELECT file_id, labels, 0 AS done FROM newest
  UNION ALL
  SELECT r.file_id, list_transform(r.labels, lambda x: CASE WHEN x = n.renames[done + 1].old_name
                                   THEN n.renames[done + 1].new_name ELSE x END), done + 1
  FROM renamed r JOIN newest n USING (file_id) WHERE done < len(n.renames)
), files AS (
  SELECT n.file_id, n.dataset, n.file_date,
         list_transform(r.labels, lambda x: replace(replace(replace(replace(replace(replace(x,
           'Samples.', ''), 'Specimens.', ''), 'Sample.', ''), 'Specimen.', ''), 'Assays.', ''),
           'Study.', '')) AS labels
  FROM newest n JOIN renamed r ON n.file_id = r.file_id AND r.done = len(n.renames)
)
SELECT row_id, dataset, file_date,
       cells[list_position(labels, 'Sample ID')] AS sample_id,
       cells[list_position(labels, 'Patient ID')] AS patient_id,
       cells[list_position(labels, 'Screening Number')] AS screening_number,
       cells[list_position(labels, 'Specimen Type')] AS specimen_type,
       cells[list_position(labels, 'Visit Code')] AS visit_code,
       cells[list_position(labels, 'Collection Date')] AS collection_date,
       cells[list_position(labels, 'Received Date')] AS received_date,
       cells[list_position(labels, 'Block Number')] AS block_number,
       cells[list_position(labels, 'Slide Count')] AS slide_count,
       cells[list_position(labels, 'Storage Location')] AS storage_location,
       cells[list_position(labels, 'Tumor Content')] AS tumor_content,
       cells[list_position(labels, 'Comments')] AS comments
FROM vendor_rows JOIN files USING (file_id) WHERE len(cells) = len(labels)
