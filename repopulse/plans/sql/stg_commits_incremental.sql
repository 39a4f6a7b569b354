-- uses: stg_commits
-- Run 1 over the early files, then every cleaned commit newer than run 1's latest author date.
WITH a AS (
    SELECT sha AS commit_sha, repo_full_name AS repo_id, committer_login, coalesce(author_login, 'Unknown') AS author_login,
           author_date, committer_date, CAST(dayofweek(author_date) AS BIGINT) AS day_of_week,
           CAST(hour(author_date) AS BIGINT) AS hour_of_day, left(message, 200) AS message
    FROM raw_commits
    WHERE sha IS NOT NULL AND strptime(regexp_extract(export_file, '(\d{8})\.csv$', 1), '%Y%m%d') <= TIMESTAMP '2023-10-30'
)
SELECT * FROM a
UNION ALL
SELECT * FROM stg_commits WHERE author_date > (SELECT max(author_date) FROM a)
