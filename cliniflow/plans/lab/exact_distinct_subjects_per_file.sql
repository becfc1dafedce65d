-- Exact distinct cleaned screening numbers per feed file.
SELECT 'lab' AS feed, file_name,
       count(DISTINCT regexp_replace(screening_number, '\.0+$', ''))::DOUBLE AS subjects
FROM lab_containers GROUP BY file_name
UNION ALL
SELECT 'repository' AS feed, file_name,
       count(DISTINCT regexp_replace(screeningnum, '\.0+$', ''))::DOUBLE AS subjects
FROM repository_samples GROUP BY file_name
