"""SentencePiece BPE encoding by backtracking, and decoding.

An encoding is right exactly when each two neighbouring tokens, merged afresh,
stay as they are.  So a part of a text is read left to right: take the longest
piece that starts here (all found in one Aho-Corasick pass) and is compatible
with the token before, else a shorter one, else give the last token back.  A
position that cannot be completed is marked in a bitfield and not tried again,
which keeps the search linear.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm import pretokens
from benchlake.llm.storage import read
from benchlake.llm.token_counts import model_file

#: Parts and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 250_000
#: Below every score.
NEVER = float("-inf")


class Encoder(dict):
    """Part of a text -> (its token ids, the same as text joined by commas)."""

    def __init__(self, model: pretokens.Model):
        super().__init__()
        self.model = model
        self.score = {p: model.library.get_score(i) for p, i in model.pieces.items()}
        self.byte = [model.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pairs: dict[tuple[str, str], bool] = {}
        # What stands at a piece's last and first character as it is merged, up to the piece itself.
        self.ends: dict[str, list[str]] = {}
        self.starts: dict[str, list[str]] = {}
        self.matches = ahocorasick.Automaton()
        for piece in sorted(model.pieces, key=len):
            merged, left, right = self.merge(piece)
            if merged == [piece]:  # others never appear in an encoding
                self.matches.add_word(piece, len(piece))
                self.ends[piece] = [*self.ends.get(right, []), piece]
                self.starts[piece] = [*self.starts.get(left, []), piece]
                if any(self.score[x] < self.score[piece] for x in (left, right) if len(x) > 1):
                    raise ValueError("a piece scores above its own parts; merges have no fixed order")
        self.matches.make_automaton()
        # The next shorter piece that starts alike.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ends), None) for p in self.ends}

    def merge(self, text: str) -> tuple[list[str], str, str]:
        """Plain BPE: join the best-scored neighbours, the leftmost of equals, until none is left.

        Returns what is left and the last two that were joined.
        """
        parts, left, right = list(text), "", ""
        while True:
            joined = [(-self.score[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score]
            if not joined:
                return parts, left, right
            i = min(joined)[1]
            left, right = parts[i:i + 2]
            parts[i:i + 2] = [left + right]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the two afresh leaves them apart.

        Replays what happens at their border: either side grows by its own next
        merge, best score first, unless a merge across the border comes before.
        """
        score, a, b = self.score, self.ends.get(left, [left]), self.starts.get(right, [right])
        i = j = 0
        while True:
            across = score.get(a[i] + b[j], NEVER)
            grow_left = score[a[i + 1]] if i + 1 < len(a) else NEVER
            grow_right = score[b[j + 1]] if j + 1 < len(b) else NEVER
            if across > grow_left and across >= grow_right and across > NEVER:
                known = False
            elif grow_left == grow_right == NEVER:
                known = True
            elif grow_left >= grow_right:
                i += 1
                continue
            else:
                j += 1
                continue
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            self.pairs[left, right] = known
            return known

    def tokens(self, text: str) -> list[str]:
        """Pieces of a part; characters outside the vocabulary stand alone."""
        # Longer matches from one start end later, so the longest is kept.
        longest = {end + 1 - size: size for end, size in self.matches.iter(text)}
        pairs, size = self.pairs, len(text)
        closed = 0  # bit i: the text from i on can't be completed
        at, last, out = 0, None, []
        while at < size:
            piece = text[at:at + longest.get(at, 1)]
            while True:
                if not closed >> at + len(piece) & 1:
                    fits = last is None or pairs.get((last, piece))
                    if fits or fits is None and self.compatible(last, piece):
                        break
                piece = self.shorter.get(piece)
                while piece is None:
                    closed |= 1 << at
                    given_back = out.pop()
                    at -= len(given_back)
                    last = out[-1] if out else None
                    piece = self.shorter.get(given_back)
            out.append(piece)
            last = piece
            at += len(piece)
        return out

    def __missing__(self, part: str) -> tuple[tuple[int, ...], str]:
        if len(self) > REMEMBERED:
            self.clear()
        ids = []
        for piece in self.tokens(part.replace(" ", pretokens.SPACE)):
            found = self.model.pieces.get(piece)
            ids += [found] if found is not None else [self.byte[b] for b in piece.encode()]
        value = tuple(ids), ",".join(map(str, ids))
        if len(part) <= 64:
            self[part] = value
        return value


@lru_cache(2)
def encoder(content: bytes) -> Encoder:
    return Encoder(pretokens.load(content))


def encode(text: str, model: bytes) -> list[int]:
    known = encoder(model)
    return list(chain.from_iterable(known[p][0] for p in pretokens.parts(text)))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns per input row doc_id, ids (array of int) and decoded.  A null or
    empty text has no ids and decodes to the empty text.  Rows are independent;
    other columns are ignored.
    """
    return _each(docs, model, "ids array<int>, decoded string",
                 lambda ids, _, text: (pa.scalar(ids, pa.list_(pa.int32())), text))


def digest_encodings(docs: DataFrame, model: bytes) -> DataFrame:
    """Like ``encode_texts``, with n_tokens and SHA-256 digests in place of the ids and the text."""
    def digests(ids: list[int], joined: str, text: str) -> tuple:
        return len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _each(docs, model, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _each(docs: DataFrame, model: bytes, columns: str, result) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(model)
        decode = known.model.library.decode
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = [known[p] for p in pretokens.parts(text.as_py())]
                ids = list(chain.from_iterable(f[0] for f in found))
                rows.append(result(ids, ",".join([f[1] for f in found]), decode(ids) if ids else ""))
            names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in zip(*rows))], names)

    slim = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, {columns}")


def document_encodings(spark, data_dir: str) -> DataFrame:
    """Encode and decode all documents with the 32,000-piece model; returns digests."""
    return digest_encodings(read(spark, data_dir, "documents"), model_file("piece_bpe_32k.model"))
