-- uses: stg_pull_requests, stg_issues
-- Pull requests and issues closed at or before their creation time.
SELECT pr_number AS entity_id, 'pull_request' AS entity_type, created_at, closed_at
FROM stg_pull_requests WHERE closed_at IS NOT NULL AND closed_at <= created_at
UNION ALL
SELECT issue_number, 'issue', created_at, closed_at
FROM stg_issues WHERE closed_at IS NOT NULL AND closed_at <= created_at
