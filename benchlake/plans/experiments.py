"""Experiment planning: sweep grids, the settings sheet, hosts and workloads.

A sweep grid is a set of axes (one device setting each) whose Cartesian
product is the agenda a host runs item by item.  The settings sheet is a
hand-made table of target settings per machine type and disk size.  Host
profiles join the hardware catalogs.  All of it is small, fixed-size data
next to the results, but every step is still a DataFrame job so that it joins
the results at any scale without a trip through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchlake.functions.settings import (
    ALWAYS, KERNEL_COLUMNS, OPTIONS, SCHEDULER, SCHEDULERS, SETTINGS, clean_text, is_integer_text,
    mask_options, merge_settings, scheduler_ok, typed,
)
from benchlake.operators.joins import broadcast_if_small
from benchlake.sources.config import read_sectioned_config, section_maps
from benchlake.sources.tables import Tables, read_table
from benchlake.workspace import job_folder

#: Combinations generated per task when a grid is expanded.
GRID_CHUNK = 100_000
DEFAULTS_FILE = "machines/default_settings.ini"
DEFAULT_KEYS = (
    "default_max_sectors_kb", "default_nr_requests", "default_read_ahead_kb",
    "default_queue_depth", "default_scheduler", "default_wbt_lat_usec",
)


# ---------------------------------------------------------------------------
# Sweep grids
# ---------------------------------------------------------------------------

def grid_axes_table(axes: DataFrame) -> DataFrame:
    """One row per grid axis: its setting, values in order, size and stride.

    The stride of an axis is the product of the sizes of the axes after it, so
    the last axis varies fastest.
    """
    values = axes.dropDuplicates(["grid_id", "axis_no", "value_no"])
    per_axis = values.groupBy("grid_id", "axis_no").agg(
        F.first("setting").alias("setting"),
        F.transform(F.array_sort(F.collect_list(F.struct("value_no", "value"))), lambda x: x["value"]).alias("values"),
    ).withColumn("size", F.size("values").cast("long"))
    later = Window.partitionBy("grid_id").orderBy(F.col("axis_no").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    return per_axis.withColumn(
        "stride", F.coalesce(F.product("size").over(later), F.lit(1.0)).cast("long")
    )


def expand_grid(axes: DataFrame) -> DataFrame:
    """The ordered agenda of each grid: one row per combination.

    ``ordinal`` numbers combinations from 1 with the last axis fastest.  Each
    grid's combinations are generated from ``sequence`` in chunks spread over
    tasks, and every setting is decoded from the ordinal with ``div`` and
    ``%`` against the axis table, so no combination list passes through the
    driver or a single task.  ``kernel_*`` columns hold the value text, the
    empty string kept; a setting without an axis is null.
    """
    table = grid_axes_table(axes)
    per_grid = table.groupBy("grid_id").agg(
        F.product("size").cast("long").alias("_total"),
        F.map_from_entries(F.collect_list(F.struct(
            F.regexp_replace("setting", "^disk_kernel_", "kernel_"),
            F.struct("values", "size", "stride"),
        ))).alias("_axes"),
    )
    chunks = per_grid.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(_total - 1) div {GRID_CHUNK}")))
    ).repartition("grid_id", "_chunk")
    combos = chunks.withColumn(
        "ordinal",
        F.explode(F.sequence(
            F.col("_chunk") * GRID_CHUNK + 1,
            F.least(F.col("_total"), (F.col("_chunk") + 1) * GRID_CHUNK),
        )),
    )

    def decode(name: str) -> Column:
        ax = F.col("_axes")[name]
        pos = (F.floor((F.col("ordinal") - 1) / ax["stride"]).cast("long") % ax["size"]) + 1
        return F.when(ax.isNotNull(), F.element_at(ax["values"], pos.cast("int")))

    return combos.select("grid_id", "ordinal", *[decode(c).alias(c) for c in KERNEL_COLUMNS])


def plan_setting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sweep grid expanded into its ordered agenda of setting combinations."""
    return expand_grid(read_table(spark, data_dir, "grid_axes"))


def valid_agenda(combos: DataFrame) -> DataFrame:
    """Distinct combinations that satisfy the scheduler rule, in agenda order.

    Empty strings become null; options of another scheduler are dropped; a
    null option of the row's own scheduler takes its default.  Then one row per
    grid and distinct combination remains (nulls equal), with the smallest
    ordinal it came from.  Numeric settings become integers; settings the grid
    has no axis for stay null.
    """
    df = combos.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in KERNEL_COLUMNS})
    df = df.withColumns({s.column: typed(F.col(s.column), s) for s in SETTINGS})
    df = mask_options(df)
    df = df.withColumns({
        s.column: F.when((F.col(SCHEDULER) == s.scheduler) & F.col(s.column).isNull(), F.lit(s.default))
        .otherwise(F.col(s.column))
        for s in OPTIONS
    })
    return df.groupBy("grid_id", *KERNEL_COLUMNS).agg(F.min("ordinal").alias("ordinal")).select(
        "grid_id", "ordinal", *KERNEL_COLUMNS
    )


def plan_valid_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid's agenda of distinct combinations that pass the scheduler rule."""
    return valid_agenda(plan_setting_grid(spark, data_dir))


# ---------------------------------------------------------------------------
# The settings sheet
# ---------------------------------------------------------------------------

SHEET_TEXT = ["vm_instance_type", "vm_cpus", "disk_size_gb", "vm_disk", *[s.source for s in SETTINGS]]


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Trim every field of the sheet; the text ``NULL`` and the empty string are null."""
    return sheet.withColumns({c: clean_text(c) for c in SHEET_TEXT})


def judge_sheet(sheet: DataFrame) -> DataFrame:
    """The trimmed lines of the settings sheet, each with the rules it breaks as ``reasons``.

    ``missing_setting``: an always-present setting is null or a numeric one is
    not an integer.  ``bad_scheduler``: the scheduler is unknown, lacks one of
    its own options or carries another scheduler's.  ``bad_key``: ``vm_disk``
    is not ``<instance type>_<disk size>``.  ``repeated_key``: another line has
    the same ``vm_disk``.
    """
    s = clean_sheet(sheet)
    missing = F.lit(False)
    for st in ALWAYS:
        v = F.col(st.source)
        missing = missing | v.isNull() | (F.lit(st.numeric) & ~is_integer_text(v))
    sched = F.col("disk_kernel_io_scheduler")
    rule = sched.isin(*SCHEDULERS)
    for o in OPTIONS:
        present = F.col(o.source).isNotNull()
        rule = rule & F.when(sched == o.scheduler, present).otherwise(~present)
    expected = F.concat(F.col("vm_instance_type"), F.lit("_"), F.col("disk_size_gb"))
    counts = s.filter(F.col("vm_disk").isNotNull()).groupBy(F.col("vm_disk").alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"))
    checked = s.join(counts, F.col("vm_disk") == F.col("_k"), "left")
    checks = {
        "bad_key": ~F.col("vm_disk").eqNullSafe(expected),
        "bad_scheduler": ~F.coalesce(rule, F.lit(False)),
        "missing_setting": missing,
        "repeated_key": F.coalesce(F.col("_n") > 1, F.lit(False)),
    }
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()])))
    return checked.withColumn("reasons", reasons).drop("_k", "_n")


def check_settings_sheet(sheet: DataFrame) -> DataFrame:
    """Every line's ``vm_disk``, broken rules, and whether it has none."""
    return judge_sheet(sheet).select("line_no", "vm_disk", "reasons", (F.size("reasons") == 0).alias("accepted"))


def check_host_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line of the settings sheet, naming each broken rule."""
    return check_settings_sheet(read_table(spark, data_dir, "host_settings"))


def latest_sheet_lines(sheet: DataFrame) -> DataFrame:
    """The winning line per ``vm_disk``: the one with the largest line number."""
    s = clean_sheet(sheet).filter(F.col("vm_disk").isNotNull())
    rest = [c for c in s.columns if c not in ("vm_disk", "line_no")]
    best = s.groupBy("vm_disk").agg(F.max(F.struct("line_no", *rest)).alias("_w"))
    return best.select("vm_disk", "_w.*")


def typed_sheet_settings(lines: DataFrame) -> DataFrame:
    """Sheet settings as typed ``kernel_*`` columns, options kept only for their scheduler."""
    df = lines.withColumns({s.column: typed(F.col(s.source), s) for s in SETTINGS})
    return mask_options(df)


def lookup_settings(hosts: DataFrame, sheet: DataFrame) -> DataFrame:
    """Target settings of each (host, instance type, disk size) from the sheet."""
    sheet_rows = typed_sheet_settings(latest_sheet_lines(sheet)).select(
        F.col("vm_disk").alias("_key"), *KERNEL_COLUMNS
    )
    keyed = hosts.withColumn(
        "vm_disk",
        F.when(F.col("disk_size_gb").isNotNull(),
               F.concat(F.col("vm_instance_type"), F.lit("_"), F.col("disk_size_gb").cast("string"))),
    )
    out = keyed.join(broadcast_if_small(sheet_rows), F.col("vm_disk") == F.col("_key"), "left")
    return out.select(
        "host", "vm_instance_type", "disk_size_gb", "vm_disk",
        F.col("_key").isNotNull().alias("found"), *KERNEL_COLUMNS,
    )


def submission_hosts(subs: DataFrame) -> DataFrame:
    return subs.select("host", "vm_instance_type", "disk_size_gb").distinct()


def lookup_host_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark host's target settings, looked up by machine type and disk size."""
    t = Tables(spark, data_dir)
    return lookup_settings(submission_hosts(t["run_submissions"]), t["host_settings"])


def _json_string(c: Column) -> Column:
    """A text as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def settings_documents(sheet: DataFrame) -> DataFrame:
    """One JSON object per ``vm_disk`` of the sheet: ``{vm_disk: {disk_kernel_*: value}}``.

    The winning line is the last one.  Null members are omitted; integer texts
    become JSON numbers and other texts stay strings.
    """
    lines = latest_sheet_lines(sheet)
    members = []
    for s in SETTINGS:
        v = F.col(s.source)
        value = F.when(is_integer_text(v), v.try_cast("int").cast("string")).otherwise(_json_string(v))
        members.append(F.when(v.isNotNull(), F.concat(F.lit(f'"{s.source}":'), value)))
    inner = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    return lines.select(
        "vm_disk", F.concat(F.lit("{"), _json_string(F.col("vm_disk")), F.lit(":"), inner, F.lit("}")).alias("document")
    )


def write_keyed_json(docs: DataFrame, target: str) -> None:
    """Write one JSON object per line to ``target`` (a folder of text files)."""
    docs.select("document").write.mode("errorifexists").text(target)


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed JSON objects back as ``(key, member, value)`` rows, values as text."""
    raw = spark.read.text(path)
    entries = raw.select(F.explode(F.from_json("value", "map<string,map<string,string>>")).alias("key", "members"))
    return entries.select("key", F.explode("members").alias("member", "value"))


def export_settings_json(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the settings sheet as keyed JSON objects, one per machine type and disk size."""
    docs = settings_documents(read_table(spark, data_dir, "host_settings")).checkpoint(eager=True)
    write_keyed_json(docs, target or job_folder(spark, "settings_json"))
    return docs


# ---------------------------------------------------------------------------
# Hosts, catalogs and configuration files
# ---------------------------------------------------------------------------

def parse_config_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The INI configuration corpus as a long table of file, section, key and value."""
    return read_sectioned_config(read_table(spark, data_dir, "config_files"))


def machine_defaults(config: DataFrame) -> DataFrame:
    """Per instance type (section of the defaults file), its six default_* values as text."""
    entries = read_sectioned_config(config.filter(F.col("file_name") == DEFAULTS_FILE))
    last = entries.groupBy("section", "key").agg(F.max_by("value", "line_no").alias("value"))
    return last.groupBy(F.col("section").alias("_section")).pivot("key", list(DEFAULT_KEYS)).agg(F.first("value"))


def _first_machine(machines: DataFrame) -> DataFrame:
    cols = ["ncpu", "memory_gib", "max_iops", "max_tput_mbps"]
    return machines.groupBy(F.col("instance_type").alias("_type")).agg(
        F.min(F.struct("vm_id", *cols)).alias("_m")
    ).select("_type", *[F.col(f"_m.{c}").alias(c) for c in ["vm_id", *cols]])


def _first_disk(disks: DataFrame) -> DataFrame:
    cols = ["provisioned_iops", "burst_iops", "provisioned_tput_mbps", "burst_tput_mbps"]
    return disks.groupBy(F.col("size_gb").alias("_size")).agg(
        F.min(F.struct("disk_id", *cols)).alias("_d")
    ).select("_size", *[F.col(f"_d.{c}").alias(f"disk_{c}") for c in cols])


def host_profiles(hosts: DataFrame, machines: DataFrame, config: DataFrame, disks: DataFrame) -> DataFrame:
    """Hosts with their machine limits, the type's default device parameters and disk limits.

    A machine type or disk size listed more than once takes its smallest id.
    """
    defaults = machine_defaults(config)
    typed_defaults = defaults.select(
        "_section",
        *[(F.col(k) if k == "default_scheduler" else F.col(k).try_cast("int")).alias(k) for k in DEFAULT_KEYS],
    )
    return (
        hosts.join(broadcast_if_small(_first_machine(machines)), F.col("vm_instance_type") == F.col("_type"), "left")
        .join(broadcast_if_small(typed_defaults), F.col("vm_instance_type") == F.col("_section"), "left")
        .join(broadcast_if_small(_first_disk(disks)), F.col("disk_size_gb") == F.col("_size"), "left")
        .drop("_type", "_section", "_size")
    )


PROFILE_COLUMNS = [
    "host", "vm_instance_type", "disk_size_gb", "ncpu", "memory_gib", "max_iops", "max_tput_mbps",
    "default_max_sectors_kb", "default_nr_requests", "default_read_ahead_kb", "default_queue_depth",
    "default_scheduler", "default_wbt_lat_usec", "disk_provisioned_iops", "disk_burst_iops",
    "disk_provisioned_tput_mbps", "disk_burst_tput_mbps",
]


def build_host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark host described by its machine, default device parameters and disk tier."""
    t = Tables(spark, data_dir)
    return host_profiles(
        submission_hosts(t["run_submissions"]), t["machine_types"], t["config_files"], t["disk_tiers"]
    ).select(*PROFILE_COLUMNS)


def derived_limits(machines: DataFrame) -> DataFrame:
    """Memory in bytes, huge pages to reserve (80% of memory in 2 MiB pages, plus one), readers."""
    mem = F.floor(F.col("memory_gib") * F.lit(2 ** 30)).cast("long")
    return machines.select(
        "vm_id", "instance_type", mem.alias("memory_bytes"),
        F.floor(mem * F.lit(0.8)).cast("long").alias("_m80"),
        (F.col("ncpu") - 1).cast("int").alias("readers"),
    ).select(
        "vm_id", "instance_type", "memory_bytes",
        (F.expr("_m80 div 2097152") + 1).cast("long").alias("huge_pages"), "readers",
    )


def host_derived_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine type the memory in bytes, the huge pages to reserve and the reader jobs."""
    return derived_limits(read_table(spark, data_dir, "machine_types"))


def metadata_documents(hosts: DataFrame, machines: DataFrame, disks: DataFrame, revision: str) -> DataFrame:
    """One nested JSON document per host; catalog numbers truncated to integers."""
    keys = ["host", "vm_instance_type", "disk_size_gb"]
    first_device = hosts.groupBy(*keys).agg(F.min_by("disk_device", "arrived_at").alias("disk_device"))
    m = _first_machine(machines)
    d = _first_disk(disks).select("_size", "disk_provisioned_iops", "disk_provisioned_tput_mbps")
    j = (
        first_device.join(broadcast_if_small(m), F.col("vm_instance_type") == F.col("_type"), "left")
        .join(broadcast_if_small(d), F.col("disk_size_gb") == F.col("_size"), "left")
    )

    def whole(c: str) -> Column:
        return F.col(c).cast("long")

    doc = F.struct(
        F.lit(revision).alias("revision"),
        F.struct(
            F.col("vm_instance_type").alias("type"), whole("ncpu").alias("ncpu"),
            whole("memory_gib").alias("memory_gib"), whole("max_iops").alias("max_iops"),
            whole("max_tput_mbps").alias("max_tput_mbps"),
        ).alias("instance"),
        F.struct(
            whole("disk_size_gb").alias("size_gb"), F.col("disk_device").alias("device"),
            whole("disk_provisioned_iops").alias("provisioned_iops"),
            whole("disk_provisioned_tput_mbps").alias("provisioned_tput_mbps"),
        ).alias("disk"),
    )
    return j.select(*keys, F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def host_metadata_documents(spark: SparkSession, data_dir: str, revision: str = "branch-16") -> DataFrame:
    """One nested JSON metadata document per benchmark host, stamped with the revision."""
    t = Tables(spark, data_dir)
    subs = t["run_submissions"].select("host", "vm_instance_type", "disk_size_gb", "disk_device", "arrived_at")
    return metadata_documents(subs, t["machine_types"], t["disk_tiers"], revision)


def default_conflicts(machines: DataFrame, config: DataFrame) -> DataFrame:
    """Where the machine catalog and the defaults file disagree on a default_* value."""
    stacked = machines.select(
        "vm_id", "instance_type",
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("setting"), F.col(k).cast("string").alias("catalog_value"))
            for k in DEFAULT_KEYS
        ])).alias("_kv"),
    ).select("vm_id", "instance_type", "_kv.*")
    entries = read_sectioned_config(config.filter(F.col("file_name") == DEFAULTS_FILE))
    file_values = entries.groupBy(F.col("section").alias("_section"), F.col("key").alias("_key")).agg(
        F.max_by("value", "line_no").alias("file_value"))
    j = stacked.join(
        broadcast_if_small(file_values),
        (F.col("instance_type") == F.col("_section")) & (F.col("setting") == F.col("_key")), "left",
    )
    return j.filter(~F.col("catalog_value").eqNullSafe(F.col("file_value"))).select(
        "vm_id", "instance_type", "setting", "catalog_value", "file_value"
    )


def catalog_default_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine types whose catalog defaults disagree with the defaults file."""
    t = Tables(spark, data_dir)
    return default_conflicts(t["machine_types"], t["config_files"])


# ---------------------------------------------------------------------------
# Workload jobs
# ---------------------------------------------------------------------------

WORKLOAD_FILE = r"^workloads/([0-9]+)_([A-Za-z]+)\.ini$"
SIZE_UNITS = {"k": 10, "m": 20, "g": 30, "t": 40}


def size_bytes(c: Column) -> Column:
    """``8k``, ``23G`` and the like in bytes; plain numbers are bytes."""
    t = F.lower(F.trim(c))
    num = F.regexp_extract(t, r"^([0-9]+)([kmgt]?)$", 1)
    unit = F.regexp_extract(t, r"^([0-9]+)([kmgt]?)$", 2)
    factor = F.coalesce(
        F.element_at(
            F.create_map(*[x for k, v in SIZE_UNITS.items() for x in (F.lit(k), F.lit(2 ** v).cast("long"))]),
            unit,
        ),
        F.lit(1).cast("long"),
    )
    return F.when(num != "", num.try_cast("long") * factor)


def workload_jobs(config: DataFrame, hosts: DataFrame) -> DataFrame:
    """One typed row per host, workload file and job section.

    A job takes its own keys, else the file's ``[global]`` ones.  ``numjobs``
    defaults to 1 and ``@ncpu-1`` means the host's vCPUs minus one.
    """
    files = config.filter(F.col("file_name").rlike(WORKLOAD_FILE))
    maps = section_maps(read_sectioned_config(files))
    glob = maps.filter(F.col("section") == "global").select(F.col("file_name").alias("_f"), F.col("options").alias("_g"))
    jobs = maps.filter(F.col("section").isNotNull() & (F.col("section") != "global")).join(
        glob, F.col("file_name") == F.col("_f"), "left"
    ).select(
        F.regexp_extract("file_name", WORKLOAD_FILE, 1).cast("int").alias("workload_id"),
        F.regexp_extract("file_name", WORKLOAD_FILE, 2).alias("workload_size"),
        F.col("section").alias("job"),
        merge_settings(F.col("_g"), F.col("options")).alias("opt"),
    )
    o = F.col("opt")
    numjobs = F.trim(o["numjobs"])
    typed_jobs = jobs.select(
        "workload_id", "workload_size", "job",
        o["rw"].alias("rw"),
        o["iodepth"].try_cast("int").alias("iodepth"),
        o["runtime"].try_cast("int").alias("runtime_s"),
        size_bytes(o["bs"]).alias("bs_bytes"),
        size_bytes(o["size"]).alias("size_bytes"),
        size_bytes(o["filesize"]).alias("filesize_bytes"),
        o["nrfiles"].try_cast("int").alias("nrfiles"),
        numjobs.alias("_numjobs"),
        F.coalesce(o["fdatasync"].try_cast("int"), F.lit(0)).alias("fdatasync"),
        F.coalesce(o["fsync_on_close"].try_cast("int"), F.lit(0)).alias("fsync_on_close"),
        o["sync_file_range"].alias("sync_file_range"),
    ).withColumn("_one", F.lit(1))
    # Every host runs every workload: hosts meet the (fixed-size) job table.
    out = hosts.withColumn("_one", F.lit(1)).join(broadcast_if_small(typed_jobs), "_one")
    numjobs_col = (
        F.when(F.col("_numjobs").isNull(), F.lit(1))
        .when(F.col("_numjobs") == "@ncpu-1", F.col("ncpu") - 1)
        .otherwise(F.col("_numjobs").try_cast("int"))
    )
    return out.select(
        "host", "workload_id", "workload_size", "job", "rw", "iodepth", "runtime_s", "bs_bytes",
        "size_bytes", "filesize_bytes", "nrfiles", numjobs_col.cast("int").alias("numjobs"),
        "fdatasync", "fsync_on_close", "sync_file_range",
    )


def expand_workload_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The I/O jobs each host runs for every workload definition."""
    t = Tables(spark, data_dir)
    m = t["machine_types"].groupBy(F.col("instance_type").alias("_type")).agg(
        F.count(F.lit(1)).alias("_n"), F.first("ncpu").alias("_ncpu"))
    hosts = t["run_submissions"].select("host", "vm_instance_type").distinct().join(
        broadcast_if_small(m), F.col("vm_instance_type") == F.col("_type"), "left"
    ).select("host", F.when(F.col("_n") == 1, F.col("_ncpu")).alias("ncpu"))
    return workload_jobs(t["config_files"], hosts)


# ---------------------------------------------------------------------------
# Settings from a formula
# ---------------------------------------------------------------------------

def apply_formula(profiles: DataFrame, formula: dict[str, Column], declared: dict[str, Column] | None = None
                  ) -> DataFrame:
    """Compute ``kernel_*`` settings per host from a formula over its profile.

    ``formula`` maps setting columns to expressions over the profile columns
    (a ``pandas_udf`` column also fits).  A setting the formula leaves out
    keeps its declared value: ``declared`` if given, else the setting's
    default.  Options of a scheduler other than the computed one are dropped.
    """
    declared = declared or {}
    cols = {}
    for s in SETTINGS:
        if s.column in formula:
            cols[s.column] = formula[s.column]
        elif s.column in declared:
            cols[s.column] = declared[s.column]
        else:
            cols[s.column] = F.lit(s.default) if not s.scheduler else F.lit(None).cast("int")
    out = profiles.withColumns(cols)
    out = out.withColumns({
        s.column: F.when((F.col(SCHEDULER) == s.scheduler) & F.col(s.column).isNull(), F.lit(s.default))
        .otherwise(F.col(s.column)) for s in OPTIONS
    })
    return mask_options(out)


def queue_depth_by_cpu() -> dict[str, Column]:
    """A formula: queue depth scaled with the vCPU count, read-ahead fixed at 128 KiB,
    deadline scheduler; the rest stays as declared."""
    return {
        "kernel_queue_depth": (F.col("ncpu") * 8).cast("int"),
        "kernel_read_ahead_kb": F.lit(128),
        "kernel_io_scheduler": F.lit("mq-deadline"),
    }


def apply_settings_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings per host from the vCPU-scaled queue-depth formula, over each host profile.

    Declared values are the host's machine-type defaults where the formula is
    silent; ``scheduler_ok`` tells whether the result passes the scheduler rule.
    """
    profiles = build_host_profiles(spark, data_dir)
    declared = {
        "kernel_max_sectors_kb": F.col("default_max_sectors_kb"),
        "kernel_nr_requests": F.col("default_nr_requests"),
        "kernel_wbt_lat_usec": F.col("default_wbt_lat_usec"),
    }
    out = apply_formula(profiles, queue_depth_by_cpu(), declared)
    return out.select("host", "vm_instance_type", "disk_size_gb", *KERNEL_COLUMNS,
                      scheduler_ok().alias("scheduler_ok"))
