-- uses: _prs, _issues
-- Share of items still open after so many days; items not closed by the end of 2024-01-30 count until then.
SELECT repo_full_name, item_type, days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY repo_full_name, item_type ORDER BY days) AS open_share
FROM (
    SELECT repo_full_name, item_type, days, closed, CAST(sum(n) OVER (PARTITION BY repo_full_name, item_type ORDER BY days DESC) AS BIGINT) AS at_risk
    FROM (
        SELECT repo_full_name, item_type, date_diff('day', CAST(created_at AS DATE), least(coalesce(CAST(closed_at AS DATE), DATE '2024-01-30'), DATE '2024-01-30')) AS days,
            count(*) AS n, count(*) FILTER (WHERE CAST(closed_at AS DATE) <= DATE '2024-01-30') AS closed
        FROM (
            SELECT repo_full_name, 'pull_request' AS item_type, created_at, closed_at FROM _prs
            UNION ALL SELECT repo_full_name, 'issue', created_at, closed_at FROM _issues
        )
        WHERE CAST(created_at AS DATE) <= DATE '2024-01-30' AND (closed_at IS NULL OR closed_at > created_at)
        GROUP BY 1, 2, 3
    )
)
WHERE closed > 0
