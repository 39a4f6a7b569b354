-- uses: _prs
-- Per author: merged, closed unmerged and open pull requests.
SELECT user_login,
       count(*) AS opened,
       count(*) FILTER (WHERE merged_at IS NOT NULL) AS merged,
       count(*) FILTER (WHERE closed_at IS NOT NULL AND merged_at IS NULL) AS closed_unmerged,
       count(*) FILTER (WHERE closed_at IS NULL) AS still_open,
       CASE WHEN count(*) FILTER (WHERE closed_at IS NOT NULL OR merged_at IS NOT NULL) > 0
            THEN CAST(count(*) FILTER (WHERE merged_at IS NOT NULL) AS DOUBLE)
                 / (count(*) FILTER (WHERE merged_at IS NOT NULL) + count(*) FILTER (WHERE closed_at IS NOT NULL AND merged_at IS NULL))
       END AS merge_rate
FROM _prs WHERE user_login IS NOT NULL
GROUP BY user_login
