-- uses: _prs, _commits
-- Per closed pull request: its author's commits in the repository while it was open.
SELECT p.repo_full_name, p.pr_number, count(c.sha) AS commits_in_window
FROM _prs p
LEFT JOIN _commits c
  ON c.repo_full_name = p.repo_full_name AND c.author_login = p.user_login
 AND c.author_date >= p.created_at AND c.author_date <= p.closed_at
WHERE p.user_login IS NOT NULL AND p.closed_at > p.created_at
GROUP BY p.repo_full_name, p.pr_number
