-- uses: _commits
-- Commits by weekday (Sunday 0) and hour.
SELECT CAST(dayofweek(author_date) AS INTEGER) AS day_of_week, CAST(hour(author_date) AS INTEGER) AS hour_of_day, count(*) AS commits
FROM _commits GROUP BY 1, 2
