-- Pull requests first exported open that later closed or merged, per repository.
WITH k AS (
    SELECT repo_full_name, pr_number,
           arg_min(closed_at IS NULL, (export_file, updated_at)) AS first_open,
           bool_or(closed_at IS NOT NULL) AS ever_closed,
           bool_or(merged_at IS NOT NULL) AS ever_merged
    FROM raw_pull_requests WHERE pr_number IS NOT NULL
    GROUP BY 1, 2
)
SELECT repo_full_name, count(*) AS keys,
       count(*) FILTER (WHERE first_open) AS first_seen_open,
       count(*) FILTER (WHERE first_open AND ever_closed) AS closed_later,
       count(*) FILTER (WHERE first_open AND ever_closed AND ever_merged) AS merged_later
FROM k GROUP BY repo_full_name
