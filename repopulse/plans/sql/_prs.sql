-- Latest state of each pull request.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_full_name, pr_number ORDER BY updated_at DESC, export_file DESC, user_login DESC NULLS LAST, draft DESC NULLS LAST, created_at DESC NULLS LAST, closed_at DESC NULLS LAST, merged_at DESC NULLS LAST) AS rn
    FROM raw_pull_requests WHERE pr_number IS NOT NULL
)
WHERE rn = 1
