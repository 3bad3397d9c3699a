"""Byte-level BPE encoding with a memo of word pieces.

The tokenizer never merges across the boundaries of its pre-tokenizer, so a
text's ids are those of its word pieces in a row.  Each worker encodes a piece
once with the ``tokenizers`` library and keeps its ids; words repeat so often
that this takes a fraction of the time of encoding whole texts.

Most texts can be cut faster still: a space starts a new piece, except within
longer white space.  So texts are split at spaces, and what lies between two of
them is looked up as a whole, with its commas and full stops.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer

# The byte-level pre-tokenizer's pattern: contractions, words, numbers, other signs, white space.
WORD_PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same for ASCII texts, which the standard library reads faster.
ASCII_PIECES = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII)
# A space between white space, or after it at the end of the text, does not start a piece.
INNER_SPACE = regex.compile(r"\s (?:\s|\Z)")
WHITE_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace()]
ASCII_SPACE = [c for c in WHITE_SPACE if c.isascii()]
SIGNS = tuple(".,;:!?")
# At about 200 bytes a text, a worker's two memos stay near 200 MB: few pieces do not follow a space.
MEMO_PIECES = 800_000
LONGEST_MEMO = 64

# Byte-level models spell each byte as one visible character: itself if it is one in Latin-1, else the next from U+0100.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SPELLING = {byte: chr(0x100 + i) for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}

_encoders: dict[str, "PieceEncoder"] = {}


def word_pieces(text: str) -> list[str]:
    return (ASCII_PIECES if text.isascii() else WORD_PIECES).findall(text)


class Memo(dict):
    """Ids by text, encoded when first asked for.

    A full memo takes nothing more, as common words come early; once it has
    missed as much as it holds, it starts anew.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.missed = encode, 0

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(self) < MEMO_PIECES:
            if len(part) <= LONGEST_MEMO:
                self[part] = ids
        else:
            self.missed += 1
            if self.missed > MEMO_PIECES:
                self.clear()
                self.missed = 0
        return ids


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``bytes``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces, self.after_space = Memo(self.piece_ids), Memo(self.part_ids)

    def piece_ids(self, piece: str) -> bytes:
        if piece[0] == " " and piece.isascii() and piece[1:].isalpha():
            spelled = SPELLING[32] + piece[1:]
        else:
            spelled = piece.encode().decode("latin-1").translate(SPELLING)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])

    def part_ids(self, part: str) -> bytes:
        """Ids of what follows a space, with the space; words, also with a sign after them, are cut without a pattern."""
        if part.isalpha():
            return self.piece_ids(" " + part)
        if part[-1:] in SIGNS and part[:-1].isalpha():
            return self.after_space[part[:-1]] + self.pieces[part[-1]]
        return self.piecewise(" " + part)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        ascii_only = text.isascii()
        if any(c + " " in text for c in (ASCII_SPACE if ascii_only else WHITE_SPACE)) and INNER_SPACE.search(text):
            return self.piecewise(text)
        first, *others = text.split(" ")
        return self.piecewise(first) + b"".join(map(self.after_space.__getitem__, others))

    def piecewise(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, word_pieces(text)))


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
