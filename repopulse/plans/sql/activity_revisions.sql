-- uses: _commits
-- The daily figures rebuilt from the files up to each export date; days are kept where they differ from the date before.
WITH e AS (
    SELECT DISTINCT strptime(split_part(split_part(f, '.', 1), '_', -1), '%Y%m%d')::DATE AS d
    FROM (SELECT export_file AS f FROM raw_commits UNION SELECT export_file FROM raw_pull_requests UNION SELECT export_file FROM raw_issues)
),
c AS (SELECT d, _commits.* FROM _commits JOIN e ON strptime(split_part(split_part(export_file, '.', 1), '_', -1), '%Y%m%d') <= d WHERE committer_date IS NOT NULL),
p AS (
    SELECT d, r.* FROM raw_pull_requests r JOIN e ON strptime(split_part(split_part(export_file, '.', 1), '_', -1), '%Y%m%d') <= d WHERE pr_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d, repo_full_name, pr_number ORDER BY updated_at DESC, export_file DESC, user_login DESC NULLS LAST, draft DESC NULLS LAST, created_at DESC NULLS LAST, closed_at DESC NULLS LAST, merged_at DESC NULLS LAST) = 1
),
i AS (
    SELECT d, r.* FROM raw_issues r JOIN e ON strptime(split_part(split_part(export_file, '.', 1), '_', -1), '%Y%m%d') <= d WHERE is_pull_request = false AND issue_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d, repo_full_name, issue_number ORDER BY updated_at DESC, export_file DESC, array_to_string(labels, chr(31)) DESC NULLS LAST, title DESC NULLS LAST, state DESC NULLS LAST, comments DESC NULLS LAST, is_pull_request DESC NULLS LAST, created_at DESC NULLS LAST, closed_at DESC NULLS LAST) = 1
),
parts AS (
    SELECT d, repo_full_name AS repo_id, committer_date::DATE AS day, count(*) AS c, count(DISTINCT committer_login) AS u, 0 AS po, 0 AS pm, NULL AS ph, 0 AS io, 0 AS ic, NULL AS ih FROM c GROUP BY 1, 2, 3
    UNION ALL SELECT d, repo_full_name, created_at::DATE, 0, 0, count(*), count(merged_at), avg(date_diff('hour', created_at, closed_at)), 0, 0, NULL FROM p GROUP BY 1, 2, 3
    UNION ALL SELECT d, repo_full_name, created_at::DATE, 0, 0, 0, 0, NULL, count(*), 0, avg(date_diff('hour', created_at, closed_at)) FROM i GROUP BY 1, 2, 3
    UNION ALL SELECT d, repo_full_name, closed_at::DATE, 0, 0, 0, 0, NULL, 0, count(*), NULL FROM i WHERE closed_at IS NOT NULL GROUP BY 1, 2, 3
),
days AS (SELECT DISTINCT repo_id, day FROM parts),
figures AS (
    SELECT repo_id, day, e.d, coalesce(sum(c), 0) AS c, coalesce(sum(u), 0) AS u, coalesce(sum(po), 0) AS po, coalesce(sum(pm), 0) AS pm, max(ph) AS ph, coalesce(sum(io), 0) AS io, coalesce(sum(ic), 0) AS ic, max(ih) AS ih
    FROM days CROSS JOIN e LEFT JOIN parts USING (repo_id, day, d) GROUP BY 1, 2, 3
),
changed AS (
    SELECT * FROM figures
    QUALIFY (c, u, po, pm, ph, io, ic, ih) IS DISTINCT FROM coalesce(lag((c, u, po, pm, ph, io, ic, ih)) OVER (PARTITION BY repo_id, day ORDER BY d), (0, 0, 0, 0, NULL, 0, 0, NULL))
)
SELECT repo_id, day AS activity_date, d AS known_from, lead(d) OVER (PARTITION BY repo_id, day ORDER BY d) AS known_to, c::BIGINT AS commits_count, u::BIGINT AS unique_committers,
    po::BIGINT AS prs_opened, pm::BIGINT AS prs_merged, ph AS avg_pr_close_hours, io::BIGINT AS issues_opened, ic::BIGINT AS issues_closed, ih AS avg_issue_close_hours
FROM changed
