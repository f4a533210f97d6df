-- Result files delivered more than once: copies, distinct versions and arrival span.
WITH c AS (
  SELECT result_file, count(*) AS copies, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
  FROM run_submissions GROUP BY result_file HAVING count(*) > 1),
v AS (SELECT result_file, count(*) AS versions FROM (SELECT DISTINCT * FROM run_submissions) GROUP BY result_file)
SELECT c.result_file, copies, versions, first_arrived_at, last_arrived_at FROM c JOIN v USING (result_file)
