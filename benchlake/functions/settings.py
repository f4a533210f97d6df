"""The block-device settings: declared once, used by every job.

A setting has a name, a type (integer or text), a default and, for scheduler
options, the scheduler that owns it.  Normalization, defaults, masking and the
scheduler consistency rule are all column expressions built from this table,
so they run inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Setting:
    suffix: str
    numeric: bool
    default: int | str
    scheduler: str | None = None  # owning scheduler of an option; None when always present

    @property
    def column(self) -> str:
        return "kernel_" + self.suffix

    @property
    def source(self) -> str:
        return "disk_kernel_" + self.suffix


#: The ten settings of a run, in the run fact's column order, with their defaults.
SETTINGS = (
    Setting("max_sectors_kb", True, 512),
    Setting("read_ahead_kb", True, 128),
    Setting("queue_depth", True, 64),
    Setting("wbt_lat_usec", True, 0),
    Setting("nr_requests", True, 128),
    Setting("rotational", True, 1),
    Setting("io_scheduler", False, "none"),
    Setting("mqdeadline_fifo_batch", True, 16, "mq-deadline"),
    Setting("mqdeadline_writes_starved", True, 2, "mq-deadline"),
    Setting("bfq_low_latency", True, 1, "bfq"),
)
#: Schedulers the results database accepts.
SCHEDULERS = ("mq-deadline", "bfq", "none")
SCHEDULER = "kernel_io_scheduler"
KERNEL_COLUMNS = [s.column for s in SETTINGS]
OPTIONS = [s for s in SETTINGS if s.scheduler]
ALWAYS = [s for s in SETTINGS if not s.scheduler]


def merge_settings(*maps: Column) -> Column:
    """One map with the keys of all; where several have a key, the rightmost value counts, also if it is null.

    A null map is an empty one.
    """
    def filled(c: Column) -> Column:
        return F.coalesce(c, F.create_map().cast("map<string,string>"))

    def merged(before: Column, later: Column) -> Column:
        return F.map_zip_with(before, later, lambda k, old, new: F.when(F.map_contains_key(later, k), new).otherwise(old))

    return reduce(merged, map(filled, maps))


def clean_text(c: Column | str) -> Column:
    """Trimmed text; the empty string and the text ``NULL`` become null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when((t == "") | (t == "NULL"), F.lit(None).cast("string")).otherwise(t)


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text; only the empty string becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.trim(c), F.lit(""))


def is_integer_text(c: Column) -> Column:
    """True when trimmed text is a whole number that fits an int."""
    t = F.trim(c)
    return t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("int").isNotNull()


def typed(c: Column, setting: Setting) -> Column:
    """The setting's typed value: an int for numeric settings (null unless integer text)."""
    if not setting.numeric:
        return c
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def bad_number(c: Column, setting: Setting) -> Column:
    """True when a present numeric value is not an integer."""
    if not setting.numeric:
        return F.lit(False)
    return c.isNotNull() & ~(c.rlike(r"^[+-]?[0-9]+$") & c.try_cast("int").isNotNull())


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill unset settings from their defaults.

    Settings that are always present take their default when null; a scheduler
    option takes its default only when the row's scheduler owns it.
    """
    cols = {}
    for s in ALWAYS:
        cols[s.column] = F.coalesce(F.col(s.column), F.lit(s.default))
    df = df.withColumns(cols)
    return df.withColumns({
        s.column: F.when(
            (F.col(SCHEDULER) == s.scheduler) & F.col(s.column).isNull(), F.lit(s.default)
        ).otherwise(F.col(s.column))
        for s in OPTIONS
    })


def mask_options(df: DataFrame) -> DataFrame:
    """Keep each scheduler option only on rows whose scheduler owns it."""
    return df.withColumns({
        s.column: F.when(F.col(SCHEDULER) == s.scheduler, F.col(s.column)) for s in OPTIONS
    })


def scheduler_ok(complete: bool = False) -> Column:
    """The scheduler consistency rule over the typed ``kernel_*`` columns.

    The scheduler must be one of ``SCHEDULERS`` and carry no option of another
    scheduler.  With ``complete=True`` it must also carry all of its own
    options (as the settings sheet must; runs get theirs from defaults).
    """
    sched = F.col(SCHEDULER)
    ok = sched.isin(*SCHEDULERS)
    for s in OPTIONS:
        present = F.col(s.column).isNotNull()
        ok = ok & (F.when(sched == s.scheduler, present if complete else F.lit(True)).otherwise(~present))
    return F.coalesce(ok, F.lit(False))
