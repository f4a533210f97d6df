"""Chats as training text, with the spans a model is to learn."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm.templates import Template

#: Each turn between marks that name its role; assistant texts are learned.
TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role|escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|escape }}{% end %}"
    "{% else %}{{ turn.text|escape }}{% end %}<|im_end|>{% end %}"
)
#: Strings with a meaning to chat models; texts that hold them are escaped.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)


def _between(slashes: str) -> re.Pattern:
    return re.compile("|".join(rf"(?<={re.escape(c[0])}){slashes}(?={re.escape(c[1:])})" for c in CONTROL))


_PLAIN, _ESCAPED = _between(r"\\*"), _between(r"\\+")


def escape(text: str) -> str:
    """Put a backslash behind a control string's first character; one more if some are there."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][1:], text)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Read (role, text) turns back from a formatted chat."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_chats(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, turn, role, text) to one row per conversation: conv_id, formatted, spans.

    ``spans`` holds the code-point ranges (start, stop) of ``formatted`` to learn.
    Turns come in order, null turn numbers first, equal numbers by role and
    text; repeated rows stay repeated.  Null roles and texts count as empty, and
    a null conv_id is a conversation of its own.  A conversation is one string,
    so one task holds it whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, {"escape": escape})
        for batch in batches:
            rendered = [compiled.render(turns=t.as_py()) for t in batch["turns"]]
            spans = pa.array([[{"start": a, "stop": b} for a, b in s] for _, s in rendered],
                             pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([t for t, _ in rendered], pa.string()), spans], ["conv_id", "formatted", "spans"])

    row = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                   F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chats = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(run, f"conv_id {kind}, formatted string, spans array<struct<start:int,stop:int>>")


def read_back(chats: DataFrame) -> DataFrame:
    """Digest formatted chats by what can be read from them again.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break
    per turn), loss_chars and loss_sha256 (the unescaped text to learn), and
    formatted_chars.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest(text: str) -> str:
            return hashlib.sha256(text.encode()).hexdigest()

        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                turns = turns_of(text)
                learned = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans)
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(learned), digest(learned), len(text)))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(c) for c in zip(*rows))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")
