"""benchlake: a Spark-native warehouse for storage and database benchmark data.

The package loads benchmark inputs (flat-file retail shards, fetched I/O result
documents, suite timing logs, hand-made settings sheets, sweep grids and hardware
catalogs) and runs the data work around them as plain DataFrame, Spark SQL and
Structured Streaming jobs:

* ``plans.retail``     -- derive or load a retail warehouse and run the
  decision-support query set on it;
* ``plans.experiments`` -- expand sweep grids, look up and validate per-host
  device settings, describe hosts from the hardware catalogs;
* ``plans.runs``       -- validate result submissions and append them to the run
  fact with ids, quarantining the rest;
* ``plans.analysis``   -- study achieved I/O against settings and limits;
* ``plans.timings``    -- collate and compare suite timings;
* ``streaming``        -- the same ingestion as incremental, restartable streams.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
