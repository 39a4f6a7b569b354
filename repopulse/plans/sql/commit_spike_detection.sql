-- uses: _commits
-- Repository days with commits above the trailing 28-day mean plus three population deviations.
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2023-01-30', DATE '2024-01-31', INTERVAL 1 DAY) t(d)),
daily AS (
    SELECT repo_full_name, CAST(author_date AS DATE) AS d, count(*) AS n FROM _commits
    WHERE CAST(author_date AS DATE) BETWEEN DATE '2023-01-30' AND DATE '2024-01-30' GROUP BY 1, 2
),
dense AS (
    SELECT r.repo_full_name, days.d, coalesce(daily.n, 0) AS n
    FROM (SELECT DISTINCT repo_full_name FROM daily) r CROSS JOIN days
    LEFT JOIN daily ON daily.repo_full_name = r.repo_full_name AND daily.d = days.d
),
w AS (
    SELECT repo_full_name, d, n,
           avg(n) OVER (PARTITION BY repo_full_name ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m,
           stddev_pop(n) OVER (PARTITION BY repo_full_name ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS s
    FROM dense
)
SELECT repo_full_name, d AS activity_date, CAST(n AS BIGINT) AS commits, m AS baseline_mean, s AS baseline_sd
FROM w WHERE d >= DATE '2023-02-27' AND n > m + 3 * s AND n >= 5
