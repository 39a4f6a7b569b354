-- Raw rows set aside, counted per table, export file and reason (a row counts under each of its reasons).
WITH names AS (SELECT DISTINCT full_name FROM raw_repositories),
flags AS (
    SELECT 'raw_repositories' AS table_name, export_file, 'missing_key' AS reason FROM raw_repositories WHERE full_name IS NULL
    UNION ALL SELECT 'raw_commits', export_file, 'missing_key' FROM raw_commits WHERE sha IS NULL
    UNION ALL SELECT 'raw_commits', export_file, 'unknown_repository' FROM raw_commits WHERE repo_full_name IS NULL OR repo_full_name NOT IN (SELECT full_name FROM names WHERE full_name IS NOT NULL)
    UNION ALL SELECT 'raw_pull_requests', export_file, 'missing_key' FROM raw_pull_requests WHERE pr_number IS NULL
    UNION ALL SELECT 'raw_pull_requests', export_file, 'unknown_repository' FROM raw_pull_requests WHERE repo_full_name IS NULL OR repo_full_name NOT IN (SELECT full_name FROM names WHERE full_name IS NOT NULL)
    UNION ALL SELECT 'raw_pull_requests', export_file, 'closed_not_after_created' FROM raw_pull_requests WHERE closed_at IS NOT NULL AND closed_at <= created_at
    UNION ALL SELECT 'raw_issues', export_file, 'missing_key' FROM raw_issues WHERE issue_number IS NULL
    UNION ALL SELECT 'raw_issues', export_file, 'unknown_repository' FROM raw_issues WHERE repo_full_name IS NULL OR repo_full_name NOT IN (SELECT full_name FROM names WHERE full_name IS NOT NULL)
    UNION ALL SELECT 'raw_issues', export_file, 'closed_not_after_created' FROM raw_issues WHERE closed_at IS NOT NULL AND closed_at <= created_at
)
SELECT table_name, export_file, reason, count(*) AS row_count FROM flags GROUP BY ALL
