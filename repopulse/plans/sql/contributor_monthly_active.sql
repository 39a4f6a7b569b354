-- uses: _commits, _prs
-- Distinct active contributors per month.
WITH a AS (
    SELECT CAST(date_trunc('month', author_date) AS DATE) AS month, author_login AS login, 'c' AS k FROM _commits WHERE author_login IS NOT NULL
    UNION ALL
    SELECT CAST(date_trunc('month', created_at) AS DATE), user_login, 'p' FROM _prs WHERE user_login IS NOT NULL
)
SELECT month,
       count(DISTINCT login) FILTER (WHERE k = 'c') AS active_committers,
       count(DISTINCT login) FILTER (WHERE k = 'p') AS active_pr_authors,
       count(DISTINCT login) AS active_contributors
FROM a GROUP BY month
