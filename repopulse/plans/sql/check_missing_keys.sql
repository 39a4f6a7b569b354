-- Raw rows whose declared key column is NULL, per table and export file.
SELECT 'raw_repositories' AS table_name, export_file, count(*) AS null_rows FROM raw_repositories WHERE full_name IS NULL GROUP BY export_file
UNION ALL SELECT 'raw_commits', export_file, count(*) FROM raw_commits WHERE sha IS NULL GROUP BY export_file
UNION ALL SELECT 'raw_pull_requests', export_file, count(*) FROM raw_pull_requests WHERE pr_number IS NULL GROUP BY export_file
UNION ALL SELECT 'raw_issues', export_file, count(*) FROM raw_issues WHERE issue_number IS NULL GROUP BY export_file
