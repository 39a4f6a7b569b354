-- Distinct commits: one row per (repo_full_name, sha) from its earliest export file.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY repo_full_name, sha ORDER BY export_file, author_login NULLS FIRST, committer_login NULLS FIRST, author_date NULLS FIRST, committer_date NULLS FIRST, message NULLS FIRST) AS rn FROM raw_commits WHERE sha IS NOT NULL)
WHERE rn = 1
