-- The run fact: distinct accepted submissions with defaults applied, catalog ids and run ids.
WITH s AS (SELECT DISTINCT * FROM run_submissions),
r AS (
  SELECT s.*,
         NULLIF(trim(disk_kernel_max_sectors_kb), '') AS r_max_sectors_kb,
         NULLIF(trim(disk_kernel_read_ahead_kb), '') AS r_read_ahead_kb,
         NULLIF(trim(disk_kernel_queue_depth), '') AS r_queue_depth,
         NULLIF(trim(disk_kernel_wbt_lat_usec), '') AS r_wbt_lat_usec,
         NULLIF(trim(disk_kernel_nr_requests), '') AS r_nr_requests,
         NULLIF(trim(disk_kernel_rotational), '') AS r_rotational,
         NULLIF(trim(disk_kernel_io_scheduler), '') AS r_io_scheduler,
         NULLIF(trim(disk_kernel_mqdeadline_fifo_batch), '') AS r_mqdeadline_fifo_batch,
         NULLIF(trim(disk_kernel_mqdeadline_writes_starved), '') AS r_mqdeadline_writes_starved,
         NULLIF(trim(disk_kernel_bfq_low_latency), '') AS r_bfq_low_latency
  FROM s),
t AS (
  SELECT r.*,
         ((r_max_sectors_kb IS NOT NULL AND NOT (regexp_matches(r_max_sectors_kb, '^[+-]?[0-9]+$') AND TRY_CAST(r_max_sectors_kb AS INTEGER) IS NOT NULL)) OR (r_read_ahead_kb IS NOT NULL AND NOT (regexp_matches(r_read_ahead_kb, '^[+-]?[0-9]+$') AND TRY_CAST(r_read_ahead_kb AS INTEGER) IS NOT NULL)) OR (r_queue_depth IS NOT NULL AND NOT (regexp_matches(r_queue_depth, '^[+-]?[0-9]+$') AND TRY_CAST(r_queue_depth AS INTEGER) IS NOT NULL)) OR (r_wbt_lat_usec IS NOT NULL AND NOT (regexp_matches(r_wbt_lat_usec, '^[+-]?[0-9]+$') AND TRY_CAST(r_wbt_lat_usec AS INTEGER) IS NOT NULL)) OR (r_nr_requests IS NOT NULL AND NOT (regexp_matches(r_nr_requests, '^[+-]?[0-9]+$') AND TRY_CAST(r_nr_requests AS INTEGER) IS NOT NULL)) OR (r_rotational IS NOT NULL AND NOT (regexp_matches(r_rotational, '^[+-]?[0-9]+$') AND TRY_CAST(r_rotational AS INTEGER) IS NOT NULL)) OR (r_mqdeadline_fifo_batch IS NOT NULL AND NOT (regexp_matches(r_mqdeadline_fifo_batch, '^[+-]?[0-9]+$') AND TRY_CAST(r_mqdeadline_fifo_batch AS INTEGER) IS NOT NULL)) OR (r_mqdeadline_writes_starved IS NOT NULL AND NOT (regexp_matches(r_mqdeadline_writes_starved, '^[+-]?[0-9]+$') AND TRY_CAST(r_mqdeadline_writes_starved AS INTEGER) IS NOT NULL)) OR (r_bfq_low_latency IS NOT NULL AND NOT (regexp_matches(r_bfq_low_latency, '^[+-]?[0-9]+$') AND TRY_CAST(r_bfq_low_latency AS INTEGER) IS NOT NULL))) AS bad_setting,
         coalesce(CASE WHEN regexp_matches(r_max_sectors_kb, '^[+-]?[0-9]+$') THEN TRY_CAST(r_max_sectors_kb AS INTEGER) END, 512) AS kernel_max_sectors_kb,
         coalesce(CASE WHEN regexp_matches(r_read_ahead_kb, '^[+-]?[0-9]+$') THEN TRY_CAST(r_read_ahead_kb AS INTEGER) END, 128) AS kernel_read_ahead_kb,
         coalesce(CASE WHEN regexp_matches(r_queue_depth, '^[+-]?[0-9]+$') THEN TRY_CAST(r_queue_depth AS INTEGER) END, 64) AS kernel_queue_depth,
         coalesce(CASE WHEN regexp_matches(r_wbt_lat_usec, '^[+-]?[0-9]+$') THEN TRY_CAST(r_wbt_lat_usec AS INTEGER) END, 0) AS kernel_wbt_lat_usec,
         coalesce(CASE WHEN regexp_matches(r_nr_requests, '^[+-]?[0-9]+$') THEN TRY_CAST(r_nr_requests AS INTEGER) END, 128) AS kernel_nr_requests,
         coalesce(CASE WHEN regexp_matches(r_rotational, '^[+-]?[0-9]+$') THEN TRY_CAST(r_rotational AS INTEGER) END, 1) AS kernel_rotational,
         coalesce(r_io_scheduler, 'none') AS kernel_io_scheduler,
         CASE WHEN coalesce(r_io_scheduler, 'none') = 'mq-deadline' THEN coalesce(CASE WHEN regexp_matches(r_mqdeadline_fifo_batch, '^[+-]?[0-9]+$') THEN TRY_CAST(r_mqdeadline_fifo_batch AS INTEGER) END, 16) ELSE CASE WHEN regexp_matches(r_mqdeadline_fifo_batch, '^[+-]?[0-9]+$') THEN TRY_CAST(r_mqdeadline_fifo_batch AS INTEGER) END END AS kernel_mqdeadline_fifo_batch,
         CASE WHEN coalesce(r_io_scheduler, 'none') = 'mq-deadline' THEN coalesce(CASE WHEN regexp_matches(r_mqdeadline_writes_starved, '^[+-]?[0-9]+$') THEN TRY_CAST(r_mqdeadline_writes_starved AS INTEGER) END, 2) ELSE CASE WHEN regexp_matches(r_mqdeadline_writes_starved, '^[+-]?[0-9]+$') THEN TRY_CAST(r_mqdeadline_writes_starved AS INTEGER) END END AS kernel_mqdeadline_writes_starved,
         CASE WHEN coalesce(r_io_scheduler, 'none') = 'bfq' THEN coalesce(CASE WHEN regexp_matches(r_bfq_low_latency, '^[+-]?[0-9]+$') THEN TRY_CAST(r_bfq_low_latency AS INTEGER) END, 1) ELSE CASE WHEN regexp_matches(r_bfq_low_latency, '^[+-]?[0-9]+$') THEN TRY_CAST(r_bfq_low_latency AS INTEGER) END END AS kernel_bfq_low_latency
  FROM r),
m AS (SELECT instance_type, count(*) AS n, min(vm_id) AS id FROM machine_types GROUP BY 1),
d AS (SELECT size_gb, count(*) AS n, min(disk_id) AS id FROM disk_tiers GROUP BY 1),
ok AS (
  SELECT t.*, m.id AS vm_id, d.id AS disk_id
  FROM t
  JOIN m ON t.vm_instance_type = m.instance_type AND m.n = 1
  JOIN d ON t.disk_size_gb = d.size_gb AND d.n = 1
  WHERE NOT bad_setting
    AND kernel_io_scheduler IN ('mq-deadline', 'bfq', 'none')
    AND (kernel_io_scheduler = 'mq-deadline' OR (kernel_mqdeadline_fifo_batch IS NULL AND kernel_mqdeadline_writes_starved IS NULL))
    AND (kernel_io_scheduler = 'bfq' OR kernel_bfq_low_latency IS NULL)
    AND settings IN (SELECT formula_id FROM settings_formulas)
    AND workload_id IS NOT NULL
    AND data IS NOT NULL AND trim(data) <> '' AND json_valid(data))
SELECT row_number() OVER (ORDER BY arrived_at, result_file, data NULLS FIRST) AS run_id,
       result_file, host, arrived_at, coalesce(schedtool, false) AS schedtool, settings, workload_id, workload_size,
       disk_id, disk_device, vm_id, nr_hw_queues,
       kernel_max_sectors_kb, kernel_read_ahead_kb, kernel_queue_depth, kernel_wbt_lat_usec, kernel_nr_requests,
       kernel_rotational, kernel_io_scheduler, kernel_mqdeadline_fifo_batch, kernel_mqdeadline_writes_starved,
       kernel_bfq_low_latency, data
FROM ok
