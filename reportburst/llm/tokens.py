"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Byte-pair encoding never crosses certain places in a text, such as white space before a word. Texts are cut
there, and a worker keeps the ids of the pieces it has seen. Texts that hold a special token's string, and
those of tokenizers with other rules, go to the tokenizers library whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_PIECES = 1_000_000  # in a worker, about 200 bytes each
PIECE_LENGTH = 64          # longer pieces, such as sentences of languages without blanks, are seldom seen again
# A word with the blank before it, or a run of white space without the blank that belongs to the next word.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SPACED_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PieceIds(dict):
    """Ids of a piece as little-endian unsigned 32-bit integers, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece) -> bytes:
        ids = self.encode(piece if isinstance(piece, str) else piece.decode())
        if len(piece) <= PIECE_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts as the tokenizers library does, without added special tokens."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        self.pieces = PieceIds(Tokenizer.from_str(definition))
        self.special = [t["content"] for t in rules["added_tokens"]]
        before, normal = rules["pre_tokenizer"] or {}, rules["normalizer"] or {}
        steps = [n["type"] for n in normal.get("normalizers", [])]
        self.drops_space = steps == ["NFC", "Replace", "Lowercase"] and before["type"] == "Sequence" \
            and before["pretokenizers"][0].get("behavior") == "Removed"
        self.keeps_space = not normal and before.get("type") == "ByteLevel" and before["use_regex"] \
            and not before["add_prefix_space"]

    def is_whole(self, text: str) -> bool:
        """Whether the text must be encoded in one piece."""
        lowered = text.lower() if "<" in text else text
        return not (self.drops_space or self.keeps_space) or any(s in lowered for s in self.special)

    def __call__(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; a null has none."""
        if not text:
            return b""
        if self.is_whole(text):
            return self.pieces.encode(text)
        pieces = text.encode().lower().split() if self.drops_space else SPACED_WORD.findall(text)
        return b"".join(map(self.pieces.__getitem__, pieces))


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, so that later tasks find its pieces."""
    return TextEncoder(definition)
