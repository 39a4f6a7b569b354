-- uses: repository_snapshot
-- Columns that changed in each repository version after the first.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY valid_from) AS n,
           lag(archived) OVER w AS p_archived, lag(created_at) OVER w AS p_created_at, lag(default_branch) OVER w AS p_default_branch,
           lag(description) OVER w AS p_description, lag(forks_count) OVER w AS p_forks_count, lag(has_pages) OVER w AS p_has_pages,
           lag(has_wiki) OVER w AS p_has_wiki, lag(language) OVER w AS p_language, lag(license_name) OVER w AS p_license_name,
           lag(open_issues_count) OVER w AS p_open_issues_count, lag(owner_login) OVER w AS p_owner_login,
           lag(stargazers_count) OVER w AS p_stargazers_count, lag(watchers_count) OVER w AS p_watchers_count
    FROM repository_snapshot
    WINDOW w AS (PARTITION BY full_name ORDER BY valid_from)
)
SELECT full_name, valid_from, list_filter([
    CASE WHEN archived IS DISTINCT FROM p_archived THEN 'archived' END,
    CASE WHEN created_at IS DISTINCT FROM p_created_at THEN 'created_at' END,
    CASE WHEN default_branch IS DISTINCT FROM p_default_branch THEN 'default_branch' END,
    CASE WHEN description IS DISTINCT FROM p_description THEN 'description' END,
    CASE WHEN forks_count IS DISTINCT FROM p_forks_count THEN 'forks_count' END,
    CASE WHEN has_pages IS DISTINCT FROM p_has_pages THEN 'has_pages' END,
    CASE WHEN has_wiki IS DISTINCT FROM p_has_wiki THEN 'has_wiki' END,
    CASE WHEN language IS DISTINCT FROM p_language THEN 'language' END,
    CASE WHEN license_name IS DISTINCT FROM p_license_name THEN 'license_name' END,
    CASE WHEN open_issues_count IS DISTINCT FROM p_open_issues_count THEN 'open_issues_count' END,
    CASE WHEN owner_login IS DISTINCT FROM p_owner_login THEN 'owner_login' END,
    CASE WHEN stargazers_count IS DISTINCT FROM p_stargazers_count THEN 'stargazers_count' END,
    CASE WHEN watchers_count IS DISTINCT FROM p_watchers_count THEN 'watchers_count' END
], lambda x: x IS NOT NULL) AS changed_columns
FROM v WHERE n > 1
