-- Study tag, file extension and viewer link of every scanned slide.
SELECT slide_id,
       CASE WHEN contains(bd_request, '-(') THEN '[' || split_part(bd_request, '-(', 1) || ']'
            ELSE '[]' END AS study,
       CASE WHEN length(slide_path) >= 4 THEN
         CASE WHEN right(slide_path, 4) = 'ndpi' THEN '.ndpi' ELSE right(slide_path, 4) END
       END AS file_extension,
       CASE WHEN regexp_matches(slide_path, '^[^/]*/[^/]*/([^/]*)/(.*)$')
            THEN 'https://viewer.example.org/view?path='
                 || regexp_extract(slide_path, '^[^/]*/[^/]*/([^/]*)/(.*)$', 1) || '%2F'
                 || regexp_extract(slide_path, '^[^/]*/[^/]*/([^/]*)/(.*)$', 2) END AS gsv_url
FROM scanned_slides
