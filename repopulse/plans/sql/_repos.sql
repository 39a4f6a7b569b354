-- Each repository's row from its latest export file.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY export_file DESC, owner_login DESC NULLS LAST, description DESC NULLS LAST, language DESC NULLS LAST, license_name DESC NULLS LAST, default_branch DESC NULLS LAST, has_wiki DESC NULLS LAST, has_pages DESC NULLS LAST, archived DESC NULLS LAST, stargazers_count DESC NULLS LAST, forks_count DESC NULLS LAST, watchers_count DESC NULLS LAST, open_issues_count DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, pushed_at DESC NULLS LAST) AS rn FROM raw_repositories)
WHERE rn = 1
