-- uses: _commits
-- Monthly retention of commit authors by first-commit month.
WITH a AS (SELECT DISTINCT author_login, CAST(date_trunc('month', author_date) AS DATE) AS month FROM _commits WHERE author_login IS NOT NULL),
c AS (SELECT author_login, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
last AS (SELECT max(month) AS lm FROM a),
g AS (
    SELECT s.cohort_month, CAST(o AS INTEGER) AS month_offset, s.cohort_size
    FROM s, last, range(0, date_diff('month', s.cohort_month, last.lm) + 1) t(o)
),
act AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset, count(*) AS n
    FROM a JOIN c USING (author_login) GROUP BY 1, 2
)
SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(act.n, 0) AS active_logins
FROM g LEFT JOIN act USING (cohort_month, month_offset)
