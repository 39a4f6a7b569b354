-- uses: _repos, _commits
-- Per owner: repositories, archived ones, stars and recently active ones.
WITH act AS (SELECT DISTINCT repo_full_name FROM _commits WHERE author_date >= TIMESTAMP '2023-12-31 00:00:00')
SELECT owner_login, count(*) AS repositories,
       count(*) FILTER (WHERE archived = true) AS archived_repositories,
       CAST(sum(stargazers_count) AS BIGINT) AS total_stars,
       count(*) FILTER (WHERE full_name IN (SELECT repo_full_name FROM act)) AS active_repositories
FROM _repos GROUP BY owner_login
