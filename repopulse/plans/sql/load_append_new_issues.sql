-- Batch A plus every row whose key has a NULL part or matches no batch A key.
WITH a AS (SELECT * FROM raw_issues WHERE strptime(regexp_extract(export_file, '(\d{8})\.csv$', 1), '%Y%m%d') <= TIMESTAMP '2023-10-30')
SELECT * FROM a
UNION ALL
SELECT * FROM raw_issues r
WHERE r.repo_full_name IS NULL OR r.issue_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM a WHERE a.repo_full_name = r.repo_full_name AND a.issue_number = r.issue_number)
