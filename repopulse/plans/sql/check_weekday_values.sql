-- uses: stg_commits
-- Commit weekday values outside 0..6 (NULL passes).
SELECT day_of_week, count(*) AS row_count
FROM stg_commits
WHERE day_of_week IS NOT NULL AND day_of_week NOT IN (0, 1, 2, 3, 4, 5, 6)
GROUP BY day_of_week
