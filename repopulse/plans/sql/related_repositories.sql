-- The ten repositories whose contributors overlap most with those of each repository.
WITH members AS (
    SELECT repo_full_name AS repo, author_login AS login FROM raw_commits WHERE sha IS NOT NULL AND author_login NOT LIKE '%[bot]'
    UNION
    SELECT repo_full_name, user_login FROM raw_pull_requests WHERE pr_number IS NOT NULL AND user_login NOT LIKE '%[bot]'
),
sizes AS (SELECT repo, count(*) AS n FROM members GROUP BY 1),
pairs AS (SELECT a.repo, b.repo AS other, count(*) AS shared FROM members a JOIN members b ON a.login = b.login AND a.repo != b.repo GROUP BY 1, 2),
scored AS (SELECT pairs.*, shared / (s.n + o.n - shared) AS similarity FROM pairs JOIN sizes s ON s.repo = pairs.repo JOIN sizes o ON o.repo = other)
SELECT repo AS repo_full_name, other AS related_repo, row_number() OVER (PARTITION BY repo ORDER BY similarity DESC, other) AS position,
    shared AS shared_contributors, similarity
FROM scored QUALIFY position <= 10
