-- Commits and distinct committers per repository and committer date.
SELECT repo_full_name AS repo_id, CAST(committer_date AS DATE) AS activity_date,
       count(*) AS commits_count, count(DISTINCT committer_login) AS unique_committers
FROM raw_commits WHERE sha IS NOT NULL AND committer_date IS NOT NULL
GROUP BY 1, 2
