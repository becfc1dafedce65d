-- Chain of custody of every specimen of the newest lab and repository snapshots.
WITH lab AS (
  SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d') AS f,
         regexp_replace(accession_number, '\.0+$', '')
           || CASE WHEN length(container_number) = 1 THEN '0' ELSE '' END || container_number
           AS specimen
  FROM lab_containers
), samples AS (
  SELECT *, try_strptime(split_part(string_split(file_name, '_')[-1], '.', 1), '%Y%m%d') AS f
  FROM repository_samples
), newest AS (SELECT * FROM lab WHERE f = (SELECT max(f) FROM lab)
), written AS (
  SELECT specimen, 1 AS o, 'collected' AS event, specimen_collection_date AS d,
         NULL::VARCHAR AS place FROM newest
  UNION ALL SELECT specimen, 2, 'lab_received', container_receipt_date, NULL FROM newest
  UNION ALL SELECT specimen, 3, 'shipped', shipped_on_datetime,
                   shipped_to_location_organization_name FROM newest
  UNION ALL SELECT external_barcode, 4, 'repository_received', first_received_date,
                   firstcustodialdepartment
  FROM samples WHERE f = (SELECT max(f) FROM samples)
), events AS (
  SELECT DISTINCT specimen, o, event, place,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?')
              THEN try_strptime(substr(d, 1, 10), '%Y-%m-%d')
              WHEN regexp_full_match(d, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
              THEN try_strptime(d, '%d-%b-%Y') END::DATE AS event_date
  FROM written
)
SELECT specimen, row_number() OVER w AS event_number, event, event_date, place,
       event_date - lag(event_date) OVER w AS days_since_previous
FROM events WHERE specimen IS NOT NULL AND event_date IS NOT NULL
WINDOW w AS (PARTITION BY specimen ORDER BY event_date, o, place NULLS FIRST)
