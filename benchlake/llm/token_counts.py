"""Token counts of whole texts under a SentencePiece BPE model, without encoding most words.

Which vocabulary strings encode alone as exactly one token is settled once, when
the model is loaded.  Parts of a text that are such strings count one; only the
others are merged, and their counts are remembered for the next text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm import pretokens
from benchlake.llm.storage import read

#: Merged parts that a worker remembers before it starts afresh.
REMEMBERED = 400_000


class Counts(dict):
    """Part of a text -> its number of tokens; parts that are one token are there from the start."""

    def __init__(self, model: pretokens.Model):
        self.model = model
        strings = list(model.pieces)
        # The library puts a space before what it encodes, so that is left off here.
        spaced = [s for s in strings if s[0] == pretokens.SPACE and len(s) > 1]
        alone = model.library.encode([s[1:] for s in spaced])
        self.whole = {s.replace(pretokens.SPACE, " "): 1 for s, ids in zip(spaced, alone, strict=True)
                      if ids == [model.pieces[s]]}
        super().__init__(self.whole)

    def __missing__(self, part: str) -> int:
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(self.whole)
        encode = self.model.library.encode
        # After a line break nothing merges, so it keeps the implied space apart.
        n = len(encode(part[1:])) if part[0] == " " and len(part) > 1 else len(encode("\n" + part)) - 2
        self[part] = n
        return n


@lru_cache(2)
def counts(content: bytes) -> Counts:
    return Counts(pretokens.load(content))


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Count the tokens of every whole text, without begin or end tokens.

    Returns per input row doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens).  A null or empty text has no bytes and no
    tokens.  Rows are independent: repeated rows and null ids pass through, and
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts(model)
        for batch in batches:
            n = [sum(map(table.__getitem__, pretokens.parts(t))) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return (slim.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def model_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; the folder defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Count the tokens of all documents under the 32,000-piece model."""
    return count_tokens(read(spark, data_dir, "documents"), model_file("piece_bpe_32k.model"))
