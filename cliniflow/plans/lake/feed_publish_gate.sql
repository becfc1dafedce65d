-- Publish decision per manifest from its marker file's UTC modification date (as_of 2023-01-03).
WITH m(manifest, marker_path) AS (
  VALUES ('flow', '/lake/_data_/_markers/clean-flow-data_intermediate.csv'),
         ('il6', '/lake/_data_/_markers/clean-il6-data_intermediate.csv')
), f AS (
  SELECT path, max((modified_at AT TIME ZONE 'UTC')::DATE) AS marker_date
  FROM share_files GROUP BY path
)
SELECT m.manifest, m.marker_path, f.marker_date,
       coalesce(f.marker_date = DATE '2023-01-03', false) AS publish
FROM m LEFT JOIN f ON f.path = m.marker_path
