-- uses: _commits
-- Fewest authors holding half of a repository's authored commits.
WITH a AS (SELECT repo_full_name, author_login, count(*) AS c FROM _commits WHERE author_login IS NOT NULL GROUP BY 1, 2),
o AS (
    SELECT *, row_number() OVER (PARTITION BY repo_full_name ORDER BY c DESC, author_login) AS k,
           sum(c) OVER (PARTITION BY repo_full_name ORDER BY c DESC, author_login ROWS UNBOUNDED PRECEDING) AS cum,
           sum(c) OVER (PARTITION BY repo_full_name) AS total,
           count(*) OVER (PARTITION BY repo_full_name) AS authors
    FROM a
)
SELECT repo_full_name, CAST(max(total) AS BIGINT) AS authored_commits, max(authors) AS authors,
       min(k) FILTER (WHERE cum * 2 >= total) AS bus_factor,
       arg_min(author_login, k) AS top_author,
       CAST(arg_min(c, k) AS DOUBLE) / max(total) AS top_author_share
FROM o GROUP BY repo_full_name
