-- uses: _commits
-- The three most active authors per repository (ties at the edge kept).
WITH a AS (SELECT repo_full_name, author_login, count(*) AS commits FROM _commits WHERE author_login IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY repo_full_name ORDER BY commits DESC) AS author_rank FROM a)
SELECT * FROM r WHERE author_rank <= 3
