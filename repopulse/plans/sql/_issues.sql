-- Latest state of each real issue (ties: latest export file, then the larger label text).
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY repo_full_name, issue_number
        ORDER BY updated_at DESC, export_file DESC, array_to_string(labels, chr(31)) DESC NULLS LAST, title DESC NULLS LAST, state DESC NULLS LAST, comments DESC NULLS LAST, is_pull_request DESC NULLS LAST, created_at DESC NULLS LAST, closed_at DESC NULLS LAST) AS rn
    FROM raw_issues WHERE is_pull_request = false AND issue_number IS NOT NULL
)
WHERE rn = 1
