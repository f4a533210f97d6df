"""Access to fetched I/O result documents (JSON text) as variant values.

Documents are parsed once with ``try_parse_json``: invalid text becomes NULL
instead of failing the job, and members are read with ``try_variant_get`` so a
missing member or a member of the wrong shape reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Directions of a job's I/O in a result document.
DIRECTIONS = ("read", "write")
#: Variant types that hold a JSON integer.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parsed(data: Column | str = "data") -> Column:
    """The document as a variant; NULL when the text is null, empty or not JSON."""
    c = F.col(data) if isinstance(data, str) else data
    return F.try_parse_json(c)


def valid_document(data: Column | str = "data") -> Column:
    """Whether the text is one JSON value, with nothing after it.

    The text must be valid both as the only item of an array and as the value of
    a member: a list of values passes the first alone, a value with further
    members the second alone.  Repeated member names are valid,
    and only a single string has a largest size (20 million characters).

    The parser remembers every member name, and histograms name thousands of
    latencies; each number as a name is read as 0, which is as valid and much faster.
    """
    c = F.col(data) if isinstance(data, str) else data
    plain = F.regexp_replace(c, r'"[0-9]{1,18}"(?=[ \t\r\n]*:)', '"0"')
    listed = F.get_json_object(F.concat(F.lit("["), plain, F.lit("]")), "$")
    member = F.get_json_object(F.concat(F.lit('{"d":'), plain, F.lit("}")), "$")
    return c.isNotNull() & (F.trim(c) != "") & listed.isNotNull() & member.isNotNull()


def get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def integer_member(v: Column, path: str) -> Column:
    """A member's value when it is a JSON integer, else NULL."""
    member = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(member).isin(*INTEGER_TYPES), F.try_variant_get(member, "$", "bigint"))


def finished_at(v: Column) -> Column:
    """When the run finished: the document's integer ``timestamp_ms`` as a timestamp."""
    return F.timestamp_millis(integer_member(v, "$.timestamp_ms"))


def jobs(v: Column) -> Column:
    """The document's jobs as an array of variants (NULL without a jobs array)."""
    return F.try_variant_get(v, "$.jobs", "array<variant>")


def side_sum(v: Column, member: str, type_: str = "double") -> Column:
    """Sum of ``member`` over both sides of all jobs; missing values count 0."""
    per_job = F.transform(
        F.coalesce(jobs(v), F.array().cast("array<variant>")),
        lambda j: F.coalesce(F.try_variant_get(j, f"$.read.{member}", type_), F.lit(0).cast(type_))
        + F.coalesce(F.try_variant_get(j, f"$.write.{member}", type_), F.lit(0).cast(type_)),
    )
    return F.aggregate(per_job, F.lit(0).cast(type_), lambda acc, x: acc + x)
