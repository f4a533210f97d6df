-- One row per timed statement of each pass and query file (smallest log id wins).
WITH d AS (
  SELECT host, revision, scale, pass_started_at, query_file, arg_min(log_text, log_id) AS log_text
  FROM timing_logs GROUP BY ALL),
t AS (
  SELECT host, revision, scale, pass_started_at,
         TRY_CAST(regexp_extract(query_file, '([0-9]+)\.out$', 1) AS INTEGER) AS query,
         regexp_extract_all(log_text, '(?m)^Time:[ \t]+([0-9]+(?:\.[0-9]+)?) ms', 1) AS ms
  FROM d)
SELECT host, revision, scale, pass_started_at, query,
       CAST(generate_subscripts(ms, 1) AS INTEGER) AS statement,
       CAST(unnest(ms) AS DECIMAL(15,3)) AS elapsed_ms
FROM t
