-- Natural keys of the raw exports found on two or more rows.
SELECT 'raw_repositories' AS table_name, full_name AS key_text, count(*) AS occurrences, count(DISTINCT export_file) AS files
FROM raw_repositories WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) >= 2
UNION ALL
SELECT 'raw_commits', sha, count(*), count(DISTINCT export_file)
FROM raw_commits WHERE sha IS NOT NULL GROUP BY sha HAVING count(*) >= 2
UNION ALL
SELECT 'raw_pull_requests', repo_full_name || '#' || CAST(pr_number AS VARCHAR), count(*), count(DISTINCT export_file)
FROM raw_pull_requests WHERE repo_full_name IS NOT NULL AND pr_number IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'raw_issues', repo_full_name || '#' || CAST(issue_number AS VARCHAR), count(*), count(DISTINCT export_file)
FROM raw_issues WHERE repo_full_name IS NOT NULL AND issue_number IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
