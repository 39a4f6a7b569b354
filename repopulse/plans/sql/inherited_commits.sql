-- Commits listed for several repositories, counted for all but the oldest of them.
WITH held AS (SELECT DISTINCT lower(repo_full_name) AS repo, sha FROM raw_commits WHERE sha IS NOT NULL),
created AS (SELECT lower(full_name) AS repo, min(created_at) AS created_at FROM raw_repositories GROUP BY 1),
origins AS (SELECT repo, sha, first_value(repo) OVER (PARTITION BY sha ORDER BY created_at NULLS LAST, repo) AS origin FROM held LEFT JOIN created USING (repo)),
sizes AS (SELECT repo, count(*) AS commits FROM held GROUP BY 1)
SELECT repo AS repo_full_name, origin AS origin_repo, count(*) AS inherited_commits, any_value(commits) AS commits, count(*) / any_value(commits) AS inherited_share
FROM origins JOIN sizes USING (repo) WHERE origin != repo GROUP BY 1, 2
