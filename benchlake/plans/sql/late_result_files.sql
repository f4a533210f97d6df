-- Distinct submissions that arrived more than an hour after their document's timestamp_ms.
WITH s AS (
  SELECT DISTINCT result_file, host, arrived_at, data FROM run_submissions
  WHERE data IS NOT NULL AND trim(data) <> '' AND json_valid(data)),
t AS (
  SELECT *, CAST(json_extract(data, '$.timestamp_ms') AS BIGINT) AS ms FROM s
  WHERE json_type(data, '$.timestamp_ms') IN ('BIGINT', 'UBIGINT'))
SELECT DISTINCT result_file, host, make_timestamp(ms * 1000) AS finished_at, arrived_at,
       CAST((epoch_us(arrived_at) - ms * 1000) / 1e6 AS DOUBLE) AS delay_seconds
FROM t WHERE (epoch_us(arrived_at) - ms * 1000) / 1e6 > 3600
