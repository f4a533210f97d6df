"""Result analysis: what the runs achieved, against their settings and limits.

The run fact keeps each result document as text.  These jobs read measures
from it (IOPS, bandwidth, bytes, latency histograms) and relate them to the
settings, the catalog limits and the sweep agenda.  Per-group statistics are
aggregates with map-side partial steps, then joined back; no job collects a
group's rows into one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchlake.functions import docs
from benchlake.functions.settings import KERNEL_COLUMNS, OPTIONS, SCHEDULER
from benchlake.llm.storage import stored
from benchlake.operators.joins import broadcast_if_small
from benchlake.plans.experiments import plan_valid_grid
from benchlake.plans.runs import accepted_rows, accepted_runs, number_measured
from benchlake.sources.tables import Tables, read_table

GROUP = ["vm_id", "disk_id", "workload_id", "workload_size"]


def _null_safe_on(left: list[str], right: list[str]) -> Column:
    cond = None
    for a, b in zip(left, right):
        c = F.col(a).eqNullSafe(F.col(b))
        cond = c if cond is None else cond & c
    return cond


# ---------------------------------------------------------------------------
# Measures from the result documents
# ---------------------------------------------------------------------------

def flatten_results(runs: DataFrame) -> DataFrame:
    """One row per run, job and direction with bytes, IOPS, bandwidth and mean latency.

    ``job_index`` counts jobs from 1 in document order.  A missing member or a
    side that is not an object reads as null; a run without a jobs array has
    no rows.
    """
    jobs = runs.select("run_id", F.posexplode(docs.jobs(docs.parsed("data"))).alias("_pos", "_job"))
    sides = jobs.select(
        "run_id", (F.col("_pos") + 1).cast("int").alias("job_index"), "_job",
        F.explode(F.array(*[F.lit(d) for d in docs.DIRECTIONS])).alias("direction"),
    )

    def side(member: str, type_: str) -> Column:
        return F.when(
            F.col("direction") == "read", docs.get(F.col("_job"), f"$.read.{member}", type_)
        ).otherwise(docs.get(F.col("_job"), f"$.write.{member}", type_))

    return sides.select(
        "run_id", "job_index",
        docs.get(F.col("_job"), "$.jobname", "string").alias("jobname"),
        "direction",
        docs.get(F.col("_job"), "$.error", "int").alias("error"),
        side("io_bytes", "bigint").alias("io_bytes"),
        side("bw", "bigint").alias("bw_kib_s"),
        side("iops", "double").alias("iops"),
        side("runtime", "bigint").alias("runtime_ms"),
        side("clat_ns.mean", "double").alias("clat_mean_ns"),
    )


def flatten_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted run's document flattened to one row per job and direction."""
    return flatten_results(accepted_runs(spark, data_dir))


def with_totals(runs: DataFrame) -> DataFrame:
    """Add ``total_iops`` (IOPS over both sides of all jobs) and ``total_bw_kib_s``, unless they are there."""
    if "total_iops" in runs.columns:
        return runs
    v = docs.parsed("data")
    return runs.withColumn("total_iops", docs.side_sum(v, "iops", "double")).withColumn(
        "total_bw_kib_s", docs.side_sum(v, "bw", "double"))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted runs with their ids, and totals in place of their documents, which are read once and not sorted."""
    return number_measured(stored(with_totals(accepted_rows(spark, data_dir)), "run_totals"))


# ---------------------------------------------------------------------------
# Settings against achieved IOPS
# ---------------------------------------------------------------------------

def setting_effects_of(runs: DataFrame) -> DataFrame:
    """Count and mean IOPS of runs per machine, disk, workload, setting and value."""
    totals = with_totals(runs).select(*GROUP, "total_iops", *[F.col(c).cast("string").alias(c) for c in KERNEL_COLUMNS])
    long = totals.unpivot([*GROUP, "total_iops"], KERNEL_COLUMNS, "setting", "value")
    return long.groupBy(*GROUP, "setting", "value").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("total_iops").alias("mean_iops")
    )


def setting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each setting's values relate to achieved IOPS, per machine, disk and workload."""
    return setting_effects_of(accepted_rows(spark, data_dir))


def best_settings_of(runs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` setting combinations with the highest mean IOPS per group.

    Ties go to the combination with the smaller first run id.  The rank runs
    over per-combination aggregates, and a rank filter lets Spark keep only the
    top rows of each group before the final sort.
    """
    combos = with_totals(runs).groupBy(*GROUP, *KERNEL_COLUMNS).agg(
        F.avg("total_iops").alias("mean_iops"),
        F.count(F.lit(1)).alias("runs"),
        F.min("run_id").alias("first_run_id"),
    )
    w = Window.partitionBy(*GROUP).orderBy(F.col("mean_iops").desc(), F.col("first_run_id").asc())
    return combos.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        *GROUP, "rank", "first_run_id", "runs", "mean_iops", *KERNEL_COLUMNS
    )


def best_settings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The best ``k`` setting combinations by mean IOPS per machine, disk and workload."""
    return best_settings_of(run_totals(spark, data_dir), k)


def utilization(runs: DataFrame, machines: DataFrame, disks: DataFrame) -> DataFrame:
    """Achieved IOPS and throughput over the lower of the machine and disk limits."""
    m = machines.select(F.col("vm_id").alias("_vm"), "max_iops", "max_tput_mbps")
    d = disks.select(F.col("disk_id").alias("_disk"), "provisioned_iops", "provisioned_tput_mbps")
    t = (
        with_totals(runs)
        .join(broadcast_if_small(m), F.col("vm_id") == F.col("_vm"))
        .join(broadcast_if_small(d), F.col("disk_id") == F.col("_disk"))
    )
    limit_iops = F.least("max_iops", "provisioned_iops")
    limit_mbps = F.least(F.col("max_tput_mbps"), F.col("provisioned_tput_mbps").cast("double"))
    total_mbps = F.col("total_bw_kib_s") / 1024
    return t.select(
        "run_id", "total_iops", limit_iops.cast("int").alias("limit_iops"),
        F.try_divide(F.col("total_iops"), limit_iops.cast("double")).alias("iops_utilization"),
        total_mbps.alias("total_mbps"), limit_mbps.alias("limit_mbps"),
        F.try_divide(total_mbps, limit_mbps).alias("tput_utilization"),
    )


def limit_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted run's IOPS and throughput against its machine and disk limits."""
    t = Tables(spark, data_dir)
    return utilization(run_totals(spark, data_dir), t["machine_types"], t["disk_tiers"])


def outliers(runs: DataFrame, min_runs: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Runs whose IOPS is more than ``z_limit`` deviations from their group's mean.

    A group is the machine, disk, workload and the ten settings (nulls equal).
    Group statistics are an aggregate joined back null-safely.  The measures are
    stored first, so that each document is read once.
    """
    keys = [*GROUP, *KERNEL_COLUMNS]
    t = stored(with_totals(runs).select("run_id", "total_iops", *keys), "run_iops")
    stats = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_runs"), F.avg("total_iops").alias("group_mean"),
        F.stddev_samp("total_iops").alias("group_stddev"),
    ).filter((F.col("group_runs") >= min_runs) & (F.col("group_stddev") > 0))
    stats = stats.select(*[F.col(k).alias("_g_" + k) for k in keys], "group_runs", "group_mean", "group_stddev")
    j = t.join(stats, _null_safe_on(keys, ["_g_" + k for k in keys]))
    z = (F.col("total_iops") - F.col("group_mean")) / F.col("group_stddev")
    return j.select("run_id", "total_iops", "group_runs", "group_mean", "group_stddev", z.alias("z")).filter(
        F.abs(F.col("z")) > z_limit)


def run_metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted runs whose IOPS lies far from runs with the same machine, disk, workload, settings."""
    return outliers(run_totals(spark, data_dir))


# ---------------------------------------------------------------------------
# Latency
# ---------------------------------------------------------------------------

PERCENTILES = (50, 90, 99)


def latency_percentiles(runs: DataFrame, by: list[str] = GROUP, ps=PERCENTILES) -> DataFrame:
    """Exact nearest-rank percentiles from merged completion-latency histograms.

    Histogram bins (latency in ns -> count) of all jobs and runs of a group are
    summed per latency, a running count over latencies gives each bin's rank,
    and ``pN`` is the smallest latency whose running count reaches
    ``ceil(N/100 * ios)``.  The running window spans one group's distinct
    latencies, which the histogram bounds, not its runs.
    """
    jobs = runs.select(*by, F.explode(docs.jobs(docs.parsed("data"))).alias("_job"))
    bins = jobs.select(
        *by, F.explode(F.array(*[F.lit(d) for d in docs.DIRECTIONS])).alias("direction"), "_job"
    ).select(
        *by, "direction",
        F.explode(
            F.when(F.col("direction") == "read", docs.get(F.col("_job"), "$.read.clat_ns.bins", "map<string,bigint>"))
            .otherwise(docs.get(F.col("_job"), "$.write.clat_ns.bins", "map<string,bigint>"))
        ).alias("_lat", "_cnt"),
    )
    keys = [*by, "direction"]
    merged = bins.select(*keys, F.col("_lat").try_cast("long").alias("latency"), "_cnt").filter(
        F.col("latency").isNotNull() & F.col("_cnt").isNotNull()
    ).groupBy(*keys, "latency").agg(F.sum("_cnt").alias("count"))
    running = Window.partitionBy(*keys).orderBy("latency").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = merged.withColumn("cum", F.sum("count").over(running)).withColumn("ios", F.sum("count").over(whole))
    aggs = [F.max("ios").cast("long").alias("ios")]
    for p in ps:
        need = F.expr(f"(ios * {p} + 99) div 100")
        aggs.append(F.min(F.when(F.col("cum") >= need, F.col("latency"))).cast("long").alias(f"p{p}_ns"))
    return ranked.groupBy(*keys).agg(*aggs).filter(F.col("ios") > 0)


def run_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency percentiles per machine, disk, workload and direction."""
    return latency_percentiles(accepted_rows(spark, data_dir))


def approx_latency(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of per-run mean latency per machine and direction.

    ``percentile_approx`` keeps a bounded summary per group, merged across
    tasks, so a machine type with most of the runs costs no more memory than
    any other; the rank error is at most ``n / accuracy``.
    """
    flat = flatten_results(runs).filter(F.col("io_bytes") > 0).join(
        runs.select(F.col("run_id").alias("_rid"), "vm_id"), F.col("run_id") == F.col("_rid"))
    q = F.percentile_approx("clat_mean_ns", [0.5, 0.9, 0.99], accuracy)
    return flat.groupBy("vm_id", "direction").agg(F.count("clat_mean_ns").alias("n"), q.alias("_q")).select(
        "vm_id", "direction", "n", F.col("_q")[0].alias("q50_ns"), F.col("_q")[1].alias("q90_ns"),
        F.col("_q")[2].alias("q99_ns"),
    ).filter(F.col("n") > 0)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency quantiles of per-run means per machine type and direction."""
    return approx_latency(accepted_runs(spark, data_dir))


# ---------------------------------------------------------------------------
# Sweep coverage
# ---------------------------------------------------------------------------

def _projection(prefix: str, axes_col: str, sched_in_grid: Column) -> list[Column]:
    """Settings compared for coverage: those the grid has an axis for, plus the
    options the (compared) scheduler owns."""
    out = []
    for c in KERNEL_COLUMNS:
        owner = next((o.scheduler for o in OPTIONS if o.column == c), None)
        keep = F.array_contains(F.col(axes_col), c)
        if owner:
            keep = keep | (sched_in_grid & (F.col(prefix + SCHEDULER) == owner))
        out.append(F.when(keep, F.col(prefix + c)).alias("_k_" + c))
    return out


def covered_combinations(runs: DataFrame, planned: DataFrame, axes: DataFrame) -> DataFrame:
    """(host, grid_id, ordinal) of planned combinations that some run of the host covers."""
    grid_axes = axes.groupBy("grid_id").agg(
        F.collect_set(F.regexp_replace("setting", "^disk_kernel_", "kernel_")).alias("_axes"))
    grid_axes = grid_axes.withColumn("_sched_axis", F.array_contains("_axes", SCHEDULER))
    grids = broadcast_if_small(grid_axes.withColumn("_one", F.lit(1)))
    # Every run is projected onto every grid's axis set (grids are a small dimension).
    r = runs.select("host", *[F.col(c).alias("r_" + c) for c in KERNEL_COLUMNS]).distinct() \
        .withColumn("_one", F.lit(1)).join(grids, "_one")
    r = r.select("host", "grid_id", *_projection("r_", "_axes", F.col("_sched_axis"))).distinct()
    p = planned.join(grid_axes, "grid_id").select(
        F.col("grid_id").alias("_pg"), "ordinal", *_projection("", "_axes", F.col("_sched_axis"))
    ).select("_pg", "ordinal", *[F.col("_k_" + c).alias("_pk_" + c) for c in KERNEL_COLUMNS])
    cond = (F.col("grid_id") == F.col("_pg")) & _null_safe_on(
        ["_k_" + c for c in KERNEL_COLUMNS], ["_pk_" + c for c in KERNEL_COLUMNS])
    return r.join(p, cond).select("host", "grid_id", "ordinal").distinct()


def _coverage_inputs(spark: SparkSession, data_dir: str):
    runs = accepted_rows(spark, data_dir)
    planned = plan_valid_grid(spark, data_dir)
    axes = read_table(spark, data_dir, "grid_axes")
    return runs, planned, axes


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and grid, how many valid planned combinations have an accepted run."""
    runs, planned, axes = _coverage_inputs(spark, data_dir)
    covered = covered_combinations(runs, planned, axes)
    sizes = planned.groupBy("grid_id").agg(F.count(F.lit(1)).alias("planned"))
    hosts = runs.select("host").distinct().withColumn("_one", F.lit(1))
    host_grids = hosts.join(broadcast_if_small(sizes.withColumn("_one", F.lit(1))), "_one").drop("_one")
    counts = covered.groupBy(F.col("host").alias("_h"), F.col("grid_id").alias("_g")).agg(
        F.count(F.lit(1)).alias("covered"))
    out = host_grids.join(counts, (F.col("host") == F.col("_h")) & (F.col("grid_id") == F.col("_g")), "left")
    return out.select(
        "host", "grid_id", F.col("planned").cast("long"),
        F.coalesce("covered", F.lit(0)).cast("long").alias("covered"),
    ).withColumn("coverage", F.col("covered") / F.col("planned"))


def rerun_agenda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and grid, the valid planned combinations still lacking an accepted run."""
    runs, planned, axes = _coverage_inputs(spark, data_dir)
    covered = covered_combinations(runs, planned, axes).select(
        F.col("host").alias("_h"), F.col("grid_id").alias("_g"), F.col("ordinal").alias("_o"))
    hosts = runs.select("host").distinct().withColumn("_one", F.lit(1))
    todo = hosts.join(broadcast_if_small(planned.withColumn("_one", F.lit(1))), "_one").drop("_one").join(
        covered,
        (F.col("host") == F.col("_h")) & (F.col("grid_id") == F.col("_g")) & (F.col("ordinal") == F.col("_o")),
        "left_anti",
    )
    w = Window.partitionBy("host", "grid_id").orderBy("ordinal")
    return todo.withColumn("next_no", F.row_number().over(w).cast("long")).select(
        "host", "grid_id", "ordinal", "next_no", *KERNEL_COLUMNS)


# ---------------------------------------------------------------------------
# Sweep sessions
# ---------------------------------------------------------------------------

def sessionize(events: DataFrame, by: str, ts: str, tie: str, gap_seconds: int) -> DataFrame:
    """Sessions of each ``by`` key: runs of events with no gap over ``gap_seconds``.

    Skew-safe: time is cut into buckets one gap long.  An event's predecessor
    is found within its (key, bucket) or, for a bucket's first event, as the
    previous bucket's last event (an event two buckets back is always more
    than a gap away).  A session's events are then labelled by its start,
    inside the bucket or carried in from earlier buckets over a per-key table
    of buckets, which time bounds; no step gathers all of a busy key's events.
    """
    gap_us = gap_seconds * 1_000_000
    e = events.select(by, ts, tie).withColumn("_us", F.unix_micros(ts)).withColumn(
        "_b", F.floor(F.col("_us") / gap_us).cast("long"))
    in_bucket = Window.partitionBy(by, "_b").orderBy("_us", tie)
    e = e.withColumn("_prev", F.lag("_us").over(in_bucket))
    prev_bucket = e.groupBy(F.col(by).alias("_k"), (F.col("_b") + 1).alias("_nb")).agg(
        F.max("_us").alias("_bmax"))
    e = e.join(prev_bucket, (F.col(by) == F.col("_k")) & (F.col("_b") == F.col("_nb")), "left").drop("_k", "_nb")
    prev = F.coalesce(F.col("_prev"), F.col("_bmax"))
    e = e.withColumn("_sid", F.when(prev.isNull() | (F.col("_us") - prev > gap_us), F.struct("_us", tie)))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_sid", F.last("_sid", ignorenulls=True).over(upto))
    per_bucket = e.groupBy(F.col(by).alias("_k"), F.col("_b").alias("_cb")).agg(F.max("_sid").alias("_bs"))
    earlier = Window.partitionBy("_k").orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.last("_bs", ignorenulls=True).over(earlier)).drop("_bs")
    e = e.join(carry, (F.col(by) == F.col("_k")) & (F.col("_b") == F.col("_cb")), "left")
    sessions = e.withColumn("_session", F.coalesce("_sid", "_carry")).groupBy(by, "_session").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("runs"))
    numbered = sessions.withColumn(
        "session_no", F.row_number().over(Window.partitionBy(by).orderBy("_session")).cast("int"))
    return numbered.select(
        by, "session_no", F.timestamp_micros("_first").alias("started_at"),
        F.timestamp_micros("_last").alias("ended_at"), "runs",
    )


def sweep_sessions_of(runs: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Sessions of each host's runs; the times are stored first, so that each document is read once."""
    timed = stored(runs.select("host", "run_id", docs.finished_at(docs.parsed("data")).alias("finished_at")), "run_times")
    return sessionize(timed.filter(F.col("finished_at").isNotNull()), "host", "finished_at", "run_id", gap_hours * 3600)


def sweep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's accepted runs split into sweep sessions separated by idle gaps.

    Ids only order runs that finished at the same time, whose order no session
    depends on, so any distinct numbers do and no document is sorted.
    """
    return sweep_sessions_of(accepted_rows(spark, data_dir).withColumn("run_id", F.monotonically_increasing_id()))


# ---------------------------------------------------------------------------
# Prediction of achieved IOPS
# ---------------------------------------------------------------------------

#: Feature sets from most to least specific; a run is predicted from the
#: most specific one with enough training runs.
BACKOFF = (
    [*GROUP, *KERNEL_COLUMNS],
    [*GROUP, "kernel_io_scheduler", "kernel_queue_depth"],
    GROUP,
    ["vm_id", "workload_id", "workload_size"],
    ["disk_id", "workload_id", "workload_size"],
    ["workload_id", "workload_size"],
    [],
)


def predict_iops(runs: DataFrame, cutoff: str = "2026-01-01", min_support: int = 3) -> DataFrame:
    """Predict total IOPS of runs finished on or after ``cutoff`` from earlier runs.

    The model is a back-off of group means in log space: for each feature set
    in ``BACKOFF`` the training runs give a per-group geometric mean (an
    aggregate); a later run takes the most specific group with at least
    ``min_support`` training runs.  Training is a handful of aggregations and
    joins, deterministic and distributed, over measures that are stored first, so
    that each document is read once.
    """
    v = F.col("_document")
    t = stored(runs.withColumn("_document", docs.parsed("data")).select(
        "run_id", docs.side_sum(v, "iops", "double").alias("total_iops"), docs.finished_at(v).alias("finished_at"),
        *GROUP, *KERNEL_COLUMNS), "run_measures")
    t = t.filter(F.col("finished_at").isNotNull())
    cut_ms = int(_dt.datetime.fromisoformat(cutoff).replace(tzinfo=_dt.timezone.utc).timestamp() * 1000)
    cut = F.timestamp_millis(F.lit(cut_ms))
    train = t.filter(F.col("finished_at") < cut).withColumn("_y", F.log1p(F.greatest(F.col("total_iops"), F.lit(0.0))))
    test = t.filter(F.col("finished_at") >= cut).select("run_id", "total_iops", *{c for ks in BACKOFF for c in ks})
    pred = None
    for level, keys in enumerate(BACKOFF):
        g = train.groupBy(*keys).agg(F.avg("_y").alias(f"_m{level}"), F.count(F.lit(1)).alias(f"_n{level}"))
        g = g.filter(F.col(f"_n{level}") >= (min_support if keys else 1))
        g = g.select(*[F.col(k).alias(f"_l{level}_{k}") for k in keys], f"_m{level}")
        if keys:
            test = test.join(broadcast_if_small(g), _null_safe_on(keys, [f"_l{level}_{k}" for k in keys]), "left")
        else:
            # The global mean is one row.
            test = test.withColumn("_one", F.lit(1)).join(
                F.broadcast(g.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")
        pred = F.col(f"_m{level}") if pred is None else F.coalesce(pred, F.col(f"_m{level}"))
    return test.select("run_id", "total_iops", F.expm1(pred).alias("predicted_iops"))


def predict_run_iops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted IOPS of recent runs, learned from earlier runs."""
    return predict_iops(accepted_runs(spark, data_dir))
