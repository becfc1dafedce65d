-- Root barcode and depth of every sample with a barcode, following parent links upward.
WITH RECURSIVE repo AS (
WITH t AS (
  SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d')::DATE AS file_date
  FROM repository_samples
)
SELECT file_name, file_date, visit_name,
       regexp_replace(enrollmentnum, '\.0+$', '') AS enrollment_number,
       regexp_replace(screeningnum, '\.0+$', '') AS screening_number,
       sampleid AS sample_id, external_barcode, parent_external_barcode,
       sampletype AS sample_type, samplestatus AS sample_status,
       firstcustodialdepartment AS received_by, first_received_date AS received_date, location
FROM t WHERE file_date = (SELECT max(file_date) FROM t)
), nodes AS (
  SELECT sample_id, external_barcode, parent_external_barcode FROM repo
  WHERE external_barcode IS NOT NULL
), owners AS (
  SELECT external_barcode, min(sample_id) AS owner FROM nodes GROUP BY 1
), linked AS (
  SELECT n.*, o.owner AS parent_id FROM nodes n
  LEFT JOIN owners o ON o.external_barcode = n.parent_external_barcode
), walk(start, cur, depth, visited) AS (
  SELECT sample_id, sample_id, 1, [sample_id] FROM linked
  UNION ALL
  SELECT w.start, l.parent_id, w.depth + 1, list_append(w.visited, l.parent_id)
  FROM walk w JOIN linked l ON l.sample_id = w.cur
  WHERE l.parent_id IS NOT NULL AND NOT list_contains(w.visited, l.parent_id)
), last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start
)
SELECT n.sample_id, n.external_barcode,
       CASE WHEN e.parent_external_barcode IS NULL THEN e.external_barcode END AS root_barcode,
       CASE WHEN e.parent_external_barcode IS NULL THEN last.depth END AS depth
FROM nodes n JOIN last ON last.start = n.sample_id JOIN linked e ON e.sample_id = last.cur
