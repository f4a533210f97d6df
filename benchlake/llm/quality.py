"""Quality rules whose limits rise with what is usual in the corpus.

Every limit has a fixed floor, which decides wherever usual values are low.
Each document's measures are compared with what is usual for its language and
source.  What is usual comes from quantile sketches: counts in logarithmic
buckets, which hold every quantile within two per cent, merge by adding counts
and come out alike however the rows are spread or a task is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchlake.llm.storage import read, stored

#: What separates words.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Ratio of neighbouring bucket limits.
GROWTH = 1.04
#: Adaptive rules: measure -> the least value that may be rejected.  A document
#: fails one when it lies above this and above its group's outer fence.
MEASURES = {"word_length": 6.5, "symbol_share": 0.05, "dup_line_share": 0.5, "repeat_share": 0.3}
#: The fence is the 75 % quantile plus this many times its distance from the median.
REACH = 8.0


def measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of ``text``.

    n_repeat_words counts the words that lie in a 3-word window found twice or
    more in the text.  A null text counts as empty.
    """
    def filled(line: Column) -> Column:
        return F.length(F.regexp_replace(line, BLANKS, "")) > 0

    def window(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get("_w", i + 1), F.get("_w", i + 2)).alias("h"), i.alias("i"))

    def twice(x: Column, i: Column) -> Column:
        return (x.h == F.get("_windows", i - 1).h) | (x.h == F.get("_windows", i + 1).h)

    def covers(start: Column, i: Column) -> Column:
        return F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - start, F.lit(3)))

    return (
        docs.withColumn("_t", F.coalesce(F.col("text").cast("string"), F.lit("")))
        .withColumn("_w", F.filter(F.split("_t", BLANKS, -1), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split("_t", "\n", -1), filled))
        .withColumn("n_words", F.size("_w").cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace("_t", BLANKS, "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace("_t", f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        # Equal windows are neighbours once sorted; the last two words start none.
        .withColumn("_windows", F.sort_array(F.slice(
            F.transform("_w", window), F.lit(1), F.greatest(F.size("_w") - 2, F.lit(0)))))
        .withColumn("_starts", F.sort_array(F.transform(F.filter("_windows", twice), lambda x: x.i)))
        .withColumn("n_repeat_words", F.aggregate(
            F.transform("_starts", covers), F.lit(0), lambda total, n: total + n).cast("long"))
        .drop("_t", "_w", "_lines", "_windows", "_starts")
    )


def _shares() -> dict[str, Column]:
    """The measures that adaptive rules look at, per word or character."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbol_share": F.col("n_symbols") / chars,
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / words}


def sketches(measured: DataFrame) -> DataFrame:
    """Quantile sketches: (lang, source, measure, bucket, n), to be merged by adding n.

    Bucket b counts values in (GROWTH ** (b - 1), GROWTH ** b]; zeros have a null bucket.
    Documents that fail the base rules are left out of what is usual.
    """
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in _shares().items()]))
    return (measured.where(~_base_failed()).select("lang", "source", values.alias("m"))
            .select("lang", "source", "m.measure",
                    F.when(F.col("m.value") > 0, F.ceil(F.log("m.value") / F.log(F.lit(GROWTH)))).alias("bucket"))
            .groupBy("lang", "source", "measure", "bucket").agg(F.count(F.lit(1)).alias("n")))


def limits(sketch: DataFrame) -> DataFrame:
    """(lang, source, one limit per measure) read from the sketches' quantiles."""
    group = ["lang", "source", "measure"]
    below = Window.partitionBy(group).orderBy(F.col("bucket").asc_nulls_first())
    ranked = sketch.withColumn("upto", F.sum("n").over(below)).withColumn("all", F.sum("n").over(Window.partitionBy(group)))
    value = F.coalesce(F.pow(F.lit(GROWTH), "bucket"), F.lit(0.0))

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("upto") >= q * F.col("all"), value))

    fences = ranked.groupBy(group).agg(quantile(0.5).alias("mid"), quantile(0.75).alias("high"))
    fence = F.col("high") + REACH * (F.col("high") - F.col("mid"))
    return fences.groupBy("lang", "source").agg(*[
        F.greatest(F.lit(least), F.max(F.when(F.col("measure") == m, fence))).alias(f"{m}_limit")
        for m, least in MEASURES.items()])


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(measured: DataFrame, group_limits: DataFrame) -> DataFrame:
    """Add base_failed and kept to measured documents by their group's limits."""
    found = group_limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                                *[F.col(f"{m}_limit").alias(f"_{m}") for m in MEASURES])
    above = [F.coalesce(value > F.col(f"_{m}"), F.lit(False)) for m, value in _shares().items()]
    return (
        measured.join(found, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("base_failed", _base_failed())
        # One test, not a conjunction: Spark would move its first half below the join and measure again there.
        .withColumn("kept", ~F.array_contains(F.array("base_failed", *above), True))
        .drop(*found.columns)
    )


def assess(docs: DataFrame) -> DataFrame:
    """Measure whole texts and keep those that are usual for their language and source.

    Returns per input row doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them repeated)
    and kept.  Null and empty texts have no words and fail; null languages and
    sources form groups of their own; repeated rows are judged alike.  Other
    columns are ignored.
    """
    slim = docs.select("doc_id", F.col("text"), "lang", "source")
    measured = stored(measures(slim).drop("text"), "measures")
    return judge(measured, stored(limits(sketches(measured)), "limits")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Assess all documents."""
    return assess(read(spark, data_dir, "documents"))
