-- uses: repository_snapshot, _commits
-- Monthly commits by the language declared at commit time (first version before history starts).
WITH v AS (SELECT full_name, valid_from, valid_to, coalesce(language, 'Unknown') AS language FROM repository_snapshot),
f AS (SELECT full_name, arg_min(language, valid_from) AS first_language FROM v GROUP BY 1),
c AS (
    SELECT c.sha, c.repo_full_name, c.author_date,
           coalesce(
               (SELECT any_value(v.language) FROM v WHERE v.full_name = c.repo_full_name AND v.valid_from <= c.author_date AND (v.valid_to IS NULL OR c.author_date < v.valid_to)),
               (SELECT f.first_language FROM f WHERE f.full_name = c.repo_full_name),
               'Unmatched') AS language
    FROM _commits c
)
SELECT language, CAST(date_trunc('month', author_date) AS DATE) AS month, count(*) AS commits FROM c GROUP BY 1, 2
