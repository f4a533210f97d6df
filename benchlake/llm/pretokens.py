"""Splitting a text where no SentencePiece BPE merge can reach across.

A merge needs a piece that spans the cut.  When no piece of a model has a space
after another character, and none holds a line break, a text falls apart before
every run of spaces and around every line break, and each part encodes alone.
"""

from __future__ import annotations

import re
from functools import lru_cache

from sentencepiece import SentencePieceProcessor

SPACE = "▁"
PARTS = re.compile(r"\n| *[^ \n]+| +")


class Model:
    """A BPE model from its file's bytes, with what its vocabulary proves about cuts."""

    def __init__(self, content: bytes):
        self.library = SentencePieceProcessor(model_proto=content)
        lib = self.library
        self.pieces = {lib.id_to_piece(i): i for i in range(lib.vocab_size())
                       if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces):
            raise ValueError("pieces span spaces or line breaks; texts of this model have no safe cuts")
        if lib.encode("a  b ", out_type=str)[0] != SPACE + "a" or lib.decode(lib.encode("a  b ")) != "a  b ":
            raise ValueError("the model must mark a text's start with a space and keep all spaces")


@lru_cache(2)
def load(content: bytes) -> Model:
    return Model(content)


def parts(text: str) -> list[str]:
    """The independent parts of a text, its implied first space included.

    A part is a line break, or its leading spaces (written as spaces) and a word.
    """
    return PARTS.findall(" " + text.replace(SPACE, " ")) if text else []
