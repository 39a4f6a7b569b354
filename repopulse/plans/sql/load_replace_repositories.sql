-- After two replace loads the table holds exactly the later file set.
SELECT * FROM raw_repositories
WHERE strptime(regexp_extract(export_file, '(\d{8})\.csv$', 1), '%Y%m%d') > TIMESTAMP '2023-10-30'
