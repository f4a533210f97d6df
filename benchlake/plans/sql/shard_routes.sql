-- Each delivered flat file, the table it loads (or none) and its line count.
SELECT file_name,
       NULLIF(regexp_extract(file_name, '^([a-z_]+)_[0-9]*_[0-9]*\.dat$', 1), '') AS table_name,
       CASE WHEN regexp_matches(file_name, '^([a-z_]+)_[0-9]*_[0-9]*\.dat$') THEN 'routed' ELSE 'skipped' END AS status,
       count(*) AS lines
FROM (SELECT file_name FROM retail_shards UNION ALL SELECT file_name FROM retail_dim_shards)
GROUP BY file_name
