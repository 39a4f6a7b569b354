-- uses: _issues
-- Issues per normalised label and creation month.
WITH l AS (
    SELECT DISTINCT repo_full_name, issue_number, lower(regexp_replace(lbl, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS label,
           CAST(date_trunc('month', created_at) AS DATE) AS month, closed_at IS NULL AS open
    FROM _issues, unnest(labels) AS t(lbl)
)
SELECT label, month, count(*) AS issues, count(*) FILTER (WHERE open) AS open_issues
FROM l WHERE label <> ''
GROUP BY label, month
