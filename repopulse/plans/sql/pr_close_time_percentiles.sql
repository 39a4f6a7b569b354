-- uses: _prs
-- Nearest-rank median and 90th percentile of close hours per repository.
WITH c AS (
    SELECT repo_full_name, date_diff('hour', created_at, coalesce(merged_at, closed_at)) AS h
    FROM _prs WHERE closed_at IS NOT NULL
), r AS (
    SELECT repo_full_name, h, row_number() OVER (PARTITION BY repo_full_name ORDER BY h) AS k, count(*) OVER (PARTITION BY repo_full_name) AS n
    FROM c
)
SELECT repo_full_name, max(n) AS closed_prs,
       min(CASE WHEN k * 100 >= n * 50 THEN h END) AS p50_hours,
       min(CASE WHEN k * 100 >= n * 90 THEN h END) AS p90_hours
FROM r GROUP BY repo_full_name
