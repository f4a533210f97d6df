"""Restoring a run table from a backup without giving any run another id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from benchlake.operators.ids import complete_ids
from benchlake.plans.runs import RUN_COLUMNS, run_order


def restore_runs(runs: DataFrame, target: str) -> DataFrame:
    """Write ``runs`` as the run table at ``target``; those without a ``run_id`` get one above all others.

    New ids follow arrival, then result file.  ``restored`` marks the runs that
    kept their id.  If two runs bring the same id, ValueError is raised and
    nothing is written.
    """
    marked = runs.select("run_id", *RUN_COLUMNS, runs["run_id"].isNotNull().alias("restored"))
    complete_ids(marked, run_order(), "run_id").write.parquet(target)
    return runs.sparkSession.read.parquet(target)
