-- Catalog ids of every (instance type, disk size) pair that submissions name, with match status.
WITH p AS (SELECT vm_instance_type, disk_size_gb, count(*) AS submissions FROM run_submissions GROUP BY 1, 2),
m AS (SELECT instance_type, count(*) AS n, min(vm_id) AS id FROM machine_types GROUP BY 1),
d AS (SELECT size_gb, count(*) AS n, min(disk_id) AS id FROM disk_tiers GROUP BY 1)
SELECT p.vm_instance_type, p.disk_size_gb,
       CASE WHEN m.n = 1 THEN m.id END AS vm_id,
       CASE WHEN m.n IS NULL THEN 'unknown' WHEN m.n > 1 THEN 'ambiguous' ELSE 'ok' END AS vm_status,
       CASE WHEN d.n = 1 THEN d.id END AS disk_id,
       CASE WHEN d.n IS NULL THEN 'unknown' WHEN d.n > 1 THEN 'ambiguous' ELSE 'ok' END AS disk_status,
       submissions
FROM p LEFT JOIN m ON p.vm_instance_type = m.instance_type LEFT JOIN d ON p.disk_size_gb = d.size_gb
