-- Batch A rows whose key is not incoming, plus every incoming row.
WITH a AS (SELECT * FROM raw_issues WHERE strptime(regexp_extract(export_file, '(\d{8})\.csv$', 1), '%Y%m%d') <= TIMESTAMP '2023-10-30'),
b AS (SELECT * FROM raw_issues WHERE strptime(regexp_extract(export_file, '(\d{8})\.csv$', 1), '%Y%m%d') > TIMESTAMP '2023-10-30')
SELECT * FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.repo_full_name = a.repo_full_name AND b.issue_number = a.issue_number)
UNION ALL
SELECT * FROM b
