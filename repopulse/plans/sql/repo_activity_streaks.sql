-- uses: _commits
-- Longest and current (ending 2024-01-30) runs of consecutive commit days per repository.
WITH d AS (SELECT DISTINCT repo_full_name, CAST(author_date AS DATE) AS day FROM _commits),
i AS (SELECT repo_full_name, day, day - CAST(row_number() OVER (PARTITION BY repo_full_name ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT repo_full_name, island, min(day) AS start_day, max(day) AS end_day, count(*) AS days FROM i GROUP BY 1, 2),
m AS (SELECT *, max(days) OVER (PARTITION BY repo_full_name) AS longest FROM r)
SELECT repo_full_name,
       CAST(sum(days) AS BIGINT) AS active_days,
       max(days) AS longest_streak_days,
       min(start_day) FILTER (WHERE days = longest) AS longest_streak_start,
       coalesce(max(days) FILTER (WHERE end_day = DATE '2024-01-30'), 0) AS current_streak_days
FROM m GROUP BY repo_full_name
