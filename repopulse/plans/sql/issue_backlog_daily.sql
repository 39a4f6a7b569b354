-- uses: _issues
-- Open-issue backlog per repository for each day from 2023-11-01 to 2024-01-30.
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2023-11-01', DATE '2024-01-31', INTERVAL 1 DAY) t(d)),
g AS (
    SELECT i.repo_full_name, days.d AS backlog_date,
           count(*) FILTER (WHERE i.created_at < days.d + INTERVAL 1 DAY AND (i.closed_at IS NULL OR i.closed_at >= days.d + INTERVAL 1 DAY)) AS open_issues,
           count(*) FILTER (WHERE CAST(i.created_at AS DATE) = days.d) AS opened_today,
           count(*) FILTER (WHERE CAST(i.closed_at AS DATE) = days.d) AS closed_today
    FROM _issues i CROSS JOIN days
    GROUP BY 1, 2
)
SELECT * FROM g WHERE open_issues > 0 OR opened_today > 0 OR closed_today > 0
