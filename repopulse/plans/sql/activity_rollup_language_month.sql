-- uses: _repos, _commits
-- Commits by language and month with subtotals and a grand total.
WITH j AS (
    SELECT coalesce(r.language, 'Unknown') AS language, CAST(date_trunc('month', c.author_date) AS DATE) AS month, c.repo_full_name
    FROM _commits c JOIN _repos r ON r.full_name = c.repo_full_name
)
SELECT language, month, CAST(grouping(language, month) AS INTEGER) AS grouping_level,
       count(*) AS commits, count(DISTINCT repo_full_name) AS repositories
FROM j GROUP BY CUBE (language, month)
