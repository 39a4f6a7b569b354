-- uses: _repos, _commits
-- Unarchived current repositories without a commit authored since 2023-11-01.
SELECT r.full_name AS repo_id,
       (SELECT max(author_date) FROM _commits c WHERE c.repo_full_name = r.full_name) AS last_commit_at,
       r.pushed_at
FROM _repos r
WHERE r.archived = false
  AND NOT EXISTS (SELECT 1 FROM _commits c WHERE c.repo_full_name = r.full_name AND c.author_date >= TIMESTAMP '2023-11-01 00:00:00')
