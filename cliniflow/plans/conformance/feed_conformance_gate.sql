-- Faults of every delivered feed file, and whether each is rare enough.
WITH dates AS (
  SELECT DISTINCT d, coalesce(
    CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(substr(d, 1, 10), '%Y-%m-%d') END,
    CASE WHEN regexp_matches(d, '^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
         THEN try_strptime(substr(d, 1, 11), '%d-%b-%Y') END,
    CASE WHEN regexp_matches(d, '^[0-9]{2} [A-Za-z]{3} [0-9]{4}')
         THEN try_strptime(substr(d, 1, 11), '%d %b %Y') END) IS NULL AS unreadable
  FROM (SELECT specimen_collection_date AS d FROM lab_containers
        UNION SELECT first_received_date FROM repository_samples
        UNION SELECT tisbiop_sampd FROM tissue_biopsies) WHERE d IS NOT NULL
), faults AS (
  SELECT 'lab_containers' AS feed, file_name, count(*) AS total_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_containers) d
                     WHERE d.file_name = t.file_name) AS repeated_rows,
         count(*) FILTER (trim(coalesce(screening_number, '')) = '') AS missing_subjects,
         count(*) FILTER (specimen_collection_date IN (SELECT d FROM dates WHERE unreadable)) AS unreadable_dates
  FROM lab_containers t GROUP BY file_name
  UNION ALL
  SELECT 'repository_samples' AS feed, file_name, count(*) AS total_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM repository_samples) d
                     WHERE d.file_name = t.file_name) AS repeated_rows,
         count(*) FILTER (trim(coalesce(screeningnum, '')) = '') AS missing_subjects,
         count(*) FILTER (first_received_date IN (SELECT d FROM dates WHERE unreadable)) AS unreadable_dates
  FROM repository_samples t GROUP BY file_name
  UNION ALL
  SELECT 'tissue_biopsies' AS feed, file_name, count(*) AS total_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tissue_biopsies) d
                     WHERE d.file_name = t.file_name) AS repeated_rows,
         count(*) FILTER (trim(coalesce(subject_name, '')) = '') AS missing_subjects,
         count(*) FILTER (tisbiop_sampd IN (SELECT d FROM dates WHERE unreadable)) AS unreadable_dates
  FROM tissue_biopsies t GROUP BY file_name
  UNION ALL
  SELECT 'assay_panels' AS feed, file_name, count(*) AS total_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assay_panels) d
                     WHERE d.file_name = t.file_name) AS repeated_rows,
         count(*) FILTER (trim(coalesce(screening_id, '')) = '') AS missing_subjects,
         count(*) FILTER (false) AS unreadable_dates
  FROM assay_panels t GROUP BY file_name
)
SELECT *, greatest(repeated_rows, missing_subjects, unreadable_dates) <= 0.02 * total_rows AS conforms
FROM faults
