-- uses: _commits
-- Share of each repository's commits authored by bot accounts.
SELECT repo_full_name, count(*) AS commits,
       count(*) FILTER (WHERE ends_with(author_login, '[bot]')) AS bot_commits,
       CAST(count(*) FILTER (WHERE ends_with(author_login, '[bot]')) AS DOUBLE) / count(*) AS bot_share
FROM _commits GROUP BY repo_full_name
