-- Activity rows naming a repository absent from the repository exports.
WITH rows AS (
    SELECT 'raw_commits' AS table_name, repo_full_name FROM raw_commits
    UNION ALL SELECT 'raw_pull_requests', repo_full_name FROM raw_pull_requests
    UNION ALL SELECT 'raw_issues', repo_full_name FROM raw_issues
)
SELECT table_name, repo_full_name, count(*) AS row_count,
       lower(repo_full_name) IN (SELECT lower(full_name) FROM raw_repositories WHERE full_name IS NOT NULL) AS case_match
FROM rows
WHERE repo_full_name NOT IN (SELECT full_name FROM raw_repositories WHERE full_name IS NOT NULL)
GROUP BY 1, 2
