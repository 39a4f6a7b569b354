-- Numbers without a listed row, from 1 to each repository's greatest known number, grouped into unbroken runs.
WITH listed AS (
    SELECT lower(repo_full_name) AS repo, pr_number AS n FROM raw_pull_requests WHERE pr_number >= 1
    UNION SELECT lower(repo_full_name), issue_number FROM raw_issues WHERE issue_number >= 1
),
named AS (SELECT DISTINCT lower(repo_full_name) AS repo, pr_number AS n FROM raw_pull_request_events WHERE pr_number >= 1),
known AS (SELECT repo, max(n) AS last FROM (FROM listed UNION ALL FROM named) GROUP BY 1),
absent AS (SELECT repo, unnest(range(1, last + 1)) AS n FROM known EXCEPT SELECT repo, n FROM listed),
runs AS (SELECT a.repo, a.n, a.n - row_number() OVER (PARTITION BY a.repo ORDER BY a.n) AS run, e.n IS NOT NULL AS named FROM absent a LEFT JOIN named e ON a.repo = e.repo AND a.n = e.n)
SELECT repo AS repo_full_name, min(n) AS first_number, max(n) AS last_number, count(*) AS missing_numbers, count(*) FILTER (WHERE named) AS with_events
FROM runs GROUP BY repo, run
