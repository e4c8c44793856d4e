-- Namespace URIs each model document declares, numbered from 1 in document order.
WITH u AS (
  SELECT file_name,
         regexp_extract_all(regexp_extract(xml, '(?s)<NamespaceUris>(.*?)</NamespaceUris>', 1), '(?s)<Uri>(.*?)</Uri>', 1) AS uris
  FROM model_files
),
i AS (SELECT file_name, uris, unnest(range(1, len(uris) + 1)) AS n FROM u)
SELECT file_name, CAST(n AS INT) AS ns_index, trim(uris[n]) AS uri FROM i
