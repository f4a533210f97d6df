-- Memory in bytes, huge pages (80% of memory in 2 MiB pages, plus one) and reader jobs per machine type.
SELECT vm_id, instance_type,
       CAST(floor(memory_gib * 1073741824) AS BIGINT) AS memory_bytes,
       CAST(floor(CAST(floor(memory_gib * 1073741824) AS BIGINT) * 0.8) AS BIGINT) // 2097152 + 1 AS huge_pages,
       CAST(ncpu - 1 AS INTEGER) AS readers
FROM machine_types
