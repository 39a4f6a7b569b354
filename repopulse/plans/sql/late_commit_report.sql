-- uses: _commits
-- Per export file after the first: commits older than everything in earlier files.
WITH f AS (SELECT export_file, max(author_date) AS mx FROM raw_commits WHERE sha IS NOT NULL GROUP BY 1),
m AS (SELECT export_file, max(mx) OVER (ORDER BY export_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM f)
SELECT m.export_file,
       count(c.sha) AS late_commits,
       min(c.author_date) AS oldest_late_at
FROM m LEFT JOIN _commits c ON c.export_file = m.export_file AND c.author_date <= m.mark
WHERE m.mark IS NOT NULL
GROUP BY m.export_file
