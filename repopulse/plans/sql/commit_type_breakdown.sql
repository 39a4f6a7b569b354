-- uses: _commits
-- Monthly commits by stated change type.
WITH l AS (
    SELECT author_date, regexp_replace(regexp_extract(coalesce(message, ''), '^([^\r\n]*)', 1), '^\s+', '') AS line FROM _commits
), t AS (
    SELECT author_date,
        CASE
            WHEN starts_with(line, 'Merge ') THEN 'merge'
            WHEN starts_with(line, 'Revert ') THEN 'revert'
            WHEN regexp_matches(line, '^(feat|fix|docs|style|refactor|perf|test|build|ci|chore|revert)(!:|:|\([^)]*\):)', 'i')
                THEN lower(regexp_extract(line, '^(feat|fix|docs|style|refactor|perf|test|build|ci|chore|revert)(!:|:|\([^)]*\):)', 1, 'i'))
            ELSE 'other'
        END AS commit_type
    FROM l
)
SELECT CAST(date_trunc('month', author_date) AS DATE) AS month, commit_type, count(*) AS commits FROM t GROUP BY 1, 2
