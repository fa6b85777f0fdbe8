-- Every landed header with its canonical name and whether it collides within its file.
WITH files AS (SELECT DISTINCT ON (file_id) file_id, headers FROM landed_files),
h AS (
  SELECT file_id, i AS position, headers[i] AS header FROM files, range(1, len(headers) + 1) t(i)
),
c AS (
  SELECT file_id, position, header,
    regexp_replace(regexp_replace(replace(lower(header), '#', ' number '), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS canonical
  FROM h
)
SELECT file_id, CAST(position AS INTEGER) AS position, header, canonical,
  canonical IS NOT NULL AND count(*) OVER (PARTITION BY file_id, canonical) > 1 AS collides
FROM c
