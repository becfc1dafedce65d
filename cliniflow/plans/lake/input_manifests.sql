-- Published-input manifests: newest files matched to name templates, routed, behind the gate.
WITH newest AS (
SELECT folder, dataset, path, file_name, modified_at, size_bytes FROM (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         string_split(regexp_extract(path, '^(.*)/[^/]*$', 1), '/')[-1] AS dataset,
         path, string_split(path, '/')[-1] AS file_name, modified_at, size_bytes,
         row_number() OVER (PARTITION BY regexp_extract(path, '^(.*)/[^/]*$', 1)
                            ORDER BY modified_at DESC, path DESC) AS rn
  FROM share_files
  WHERE share = 'lake' AND ends_with(string_split(path, '/')[-1], '.csv')
) WHERE rn = 1
), templates AS (
  SELECT t.Original_Filename AS original_filename,
         split_part(t.Published_Filename, '<', 1) AS stem
  FROM (SELECT unnest(from_json(body, '[{"Original_Filename":"VARCHAR","Published_Filename":"VARCHAR"}]')) AS t
        FROM share_files WHERE path = '/lake/_data_/_config/published_names.json')
), matched AS (
  SELECT n.path AS filepath, n.file_name AS filename, t.original_filename
  FROM newest n JOIN templates t ON split_part(n.file_name, '202', 1) = t.stem
), pats(pattern) AS (
  VALUES ('site_il6_<DATE>'), ('pt-id_<DATE>'), ('irr_infusion_<DATE>'), ('kx_conc_<DATE>')
), picked AS (
  SELECT p.pattern, max(m.filepath) AS filepath
  FROM pats p JOIN matched m ON contains(m.original_filename, p.pattern) GROUP BY p.pattern
), gate AS (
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
), routed AS (
  SELECT DISTINCT 'il6' AS manifest, m.* FROM matched m JOIN picked p ON m.filepath = p.filepath
  UNION ALL
  SELECT 'flow', m.* FROM matched m
  WHERE m.filepath NOT IN (SELECT filepath FROM picked WHERE pattern = 'site_il6_<DATE>')
)
SELECT r.* FROM routed r JOIN gate g ON g.manifest = r.manifest WHERE g.publish
