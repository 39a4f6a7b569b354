-- uses: _commits
-- Authors whose first commit to a repository is on or after 2023-12-31.
SELECT repo_full_name, author_login, min(author_date) AS first_commit_at
FROM _commits WHERE author_login IS NOT NULL
GROUP BY 1, 2 HAVING min(author_date) >= TIMESTAMP '2023-12-31 00:00:00'
