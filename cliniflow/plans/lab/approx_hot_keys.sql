-- Screening numbers carrying more than 1% of all lab rows (exact shares).
SELECT screening_number, count(*) / (SELECT count(*) FROM lab_containers) AS row_share
FROM (SELECT regexp_replace(screening_number, '\.0+$', '') AS screening_number FROM lab_containers)
WHERE screening_number IS NOT NULL
GROUP BY screening_number
HAVING count(*) / (SELECT count(*) FROM lab_containers) > 0.01
