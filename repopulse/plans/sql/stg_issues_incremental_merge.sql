-- Run 1 over the early files, then a merge of the rows updated after its latest update time.
WITH s AS (
    SELECT repo_full_name AS repo_id, CAST(issue_number AS INTEGER) AS issue_number, CAST(comments AS INTEGER) AS comments,
           created_at, updated_at, closed_at, is_pull_request, date_diff('hour', created_at, closed_at) AS time_to_close_hours,
           export_file, array_to_string(labels, chr(31)) AS lbl
    FROM raw_issues WHERE is_pull_request = false AND issue_number IS NOT NULL
), a AS (
    SELECT * FROM s WHERE strptime(regexp_extract(export_file, '(\d{8})\.csv$', 1), '%Y%m%d') <= TIMESTAMP '2023-10-30'
), n AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_id, issue_number ORDER BY updated_at DESC, export_file DESC, lbl DESC NULLS LAST, comments DESC NULLS LAST, created_at DESC NULLS LAST, closed_at DESC NULLS LAST, is_pull_request DESC NULLS LAST) AS rn
        FROM s WHERE updated_at > (SELECT max(updated_at) FROM a)
    ) WHERE rn = 1
)
SELECT * EXCLUDE (export_file, lbl) FROM a
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.repo_id = a.repo_id AND n.issue_number = a.issue_number)
UNION ALL
SELECT * EXCLUDE (export_file, lbl) FROM n
