"""From raw documents to packed training rows, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept; its result is written as Parquet and read again as the next one's input.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.llm import language, packing, quality, repeats, simhash
from benchlake.llm.storage import read, stored
from benchlake.llm.token_counts import model_file


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those unlike every language that ``lang`` names."""
    rest = [c for c in docs.columns if c != "text"]  # a text is sent to the model once, not inside its row too
    judged = language.predict(docs.select(F.struct(*rest).alias("rest"), F.col("text").cast("string")), language.train(docs))
    return judged.where("accepted").select(*[F.col(c if c == "text" else f"rest.`{c}`").cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def usual_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are far from usual for their language and source."""
    measured = stored(quality.measures(docs.select("text", "lang", "source")).drop("text"), "measures")
    limits = stored(quality.limits(quality.sketches(measured)), "limits")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text", "lang", "source")
    return quality.judge(quality.measures(whole), limits).where("kept").select("doc.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    key = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    chosen = stored(groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct(), "chosen")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("_key"))
    return whole.join(chosen, "_key", "left_semi").dropDuplicates(["_key"]).select("doc.*")


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document may become empty, and n_chars follows."""
    rest = [c for c in docs.columns if c not in ("text", "doc_id")]
    cut = repeats.remove_repeats(docs.select("doc_id", F.struct(*rest).alias("rest"), "text"), whole_characters=True)
    text = F.col("kept").cast("string")
    made = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[made.get(c, F.col(f"rest.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into rows of 1,024 tokens."""
    return packing.pack_documents(docs, model_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("quality rules", usual_quality),
    ("near-duplicate removal", one_of_near_duplicates),
    ("repeated-passage removal", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
