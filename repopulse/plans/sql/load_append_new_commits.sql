-- Batch A plus every row whose sha is NULL or absent from batch A.
WITH a AS (SELECT * FROM raw_commits WHERE strptime(regexp_extract(export_file, '(\d{8})\.csv$', 1), '%Y%m%d') <= TIMESTAMP '2023-10-30')
SELECT * FROM a
UNION ALL
SELECT * FROM raw_commits r WHERE r.sha IS NULL OR r.sha NOT IN (SELECT sha FROM a WHERE sha IS NOT NULL)
