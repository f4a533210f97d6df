-- INI texts as (file, line, section, key, value); comments, blanks and other lines skipped.
WITH a AS (SELECT file_name, regexp_split_to_array(body, '\r?\n') AS arr FROM config_files),
l AS (SELECT file_name, generate_subscripts(arr, 1) AS line_no, trim(unnest(arr)) AS t FROM a),
k AS (
  SELECT *, CASE WHEN regexp_matches(t, '^\[.*\]$') THEN trim(regexp_extract(t, '^\[(.*)\]$', 1)) END AS hdr
  FROM l WHERE t <> '' AND NOT starts_with(t, ';') AND NOT starts_with(t, '#')),
s AS (
  SELECT *, last_value(hdr IGNORE NULLS) OVER (
    PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
  FROM k)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, section,
       trim(split_part(t, '=', 1)) AS key, trim(substr(t, strpos(t, '=') + 1)) AS value
FROM s WHERE hdr IS NULL AND contains(t, '=')
