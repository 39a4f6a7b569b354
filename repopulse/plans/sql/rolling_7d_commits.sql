-- uses: _commits
-- Commits per repository and active day, and over the seven days ending that day.
WITH d AS (SELECT repo_full_name, CAST(author_date AS DATE) AS activity_date, count(*) AS commits_day FROM _commits GROUP BY 1, 2)
SELECT a.repo_full_name, a.activity_date, a.commits_day,
       (SELECT sum(b.commits_day) FROM d b WHERE b.repo_full_name = a.repo_full_name
          AND b.activity_date BETWEEN a.activity_date - INTERVAL 6 DAY AND a.activity_date) AS commits_7d
FROM d a
