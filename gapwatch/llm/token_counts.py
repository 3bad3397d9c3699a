"""Token counts from a byte-level BPE tokenizer compiled to a finite-state transducer.

The transducer reads a word piece byte by byte; each transition says by how
much the number of tokens changes, so a piece's count is the sum along its path.
A state holds what later bytes can still change: for every place where a
token could have begun, how far into the vocabulary's trie it has come, the last
token before that place, and the tokens counted since.  When a token ends, it is
taken if the tokenizer leaves it and the token before it apart; exactly one
token passes, because a sequence is the tokenizer's own as soon as all its
neighbouring pairs are.  States are compiled when a text first reaches them.

Texts are read in chunks.  A chunk's map from the state before it to the state
after it is short: what precedes the first certain piece boundary completes
the state before, what follows the last one is the state after, and between
them lies a constant count.  Joining such maps is associative, so they are
combined pairwise, whatever the length of the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapwatch.llm.common import read_documents, texts
from gapwatch.llm.subwords import LONGEST_MEMO, SPELLING, default_tokenizer, word_pieces

# A worker remembers the counts of so many pieces.
MEMO_PIECES = 800_000

CHUNK = 1 << 18
STATES = 200_000
NO_TOKEN = -1
# A piece always ends between a sign and white space, whatever stands around them.
CERTAIN_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")
LAST_CERTAIN_BOUNDARY = regex.compile(r"(?r)(?<=\S)(?=\s)")

_counters: dict[str, "TokenCounter"] = {}


class ChunkMap(NamedTuple):
    """What a chunk does to the piece left open before it.

    ``count`` is None if the chunk has no certain boundary; ``before`` is then all of it.
    """

    before: str
    count: int | None
    after: str


class TokenCounter:
    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        letters = {chr(b): b for b in range(256)} | {s: b for b, s in SPELLING.items()}
        for b in SPELLING:
            letters.pop(chr(b))
        self.spelled, self.child, self.token_at = {}, {}, {}
        nodes = 1
        for word, token in tokenizer.get_vocab(with_added_tokens=False).items():
            if word in self.special:
                continue
            self.spelled[token], node = word, 0
            for byte in map(letters.__getitem__, word):
                step = node << 8 | byte
                if step not in self.child:
                    self.child[step], nodes = nodes, nodes + 1
                node = self.child[step]
            self.token_at[node] = token
        self.apart: dict[tuple[int, int], bool] = {}
        self.counts: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        """Start again with the first state only; states are compiled anew when needed."""
        # Places where a token may begin: trie node, token before, tokens since.
        first = ((0, NO_TOKEN, 0),)
        self.states, self.numbers, self.steps = [first], {first: 0}, {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether the tokenizer leaves these two tokens as they are when one follows the other."""
        pair = (left, right)
        if pair not in self.apart:
            if len(self.apart) >= MEMO_PIECES:
                self.apart.clear()
            self.apart[pair] = [t.id for t in self.model.tokenize(self.spelled[left] + self.spelled[right])] == [left, right]
        return self.apart[pair]

    def compile_step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        reached = [(self.child[node << 8 | byte], last, since) for node, last, since in self.states[state] if node << 8 | byte in self.child]
        token, change = next(
            (self.token_at[node], 1 - since) for node, last, since in reached
            if node in self.token_at and (last == NO_TOKEN or self.stays_apart(last, self.token_at[node])))
        key = (*((node, last, since + change) for node, last, since in reached), (0, token, 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        self.steps[state << 8 | byte] = step = (self.numbers[key], change)
        return step

    def count_piece(self, piece: str) -> int:
        if len(self.states) > STATES:
            self.forget()
        state, total, steps = 0, 0, self.steps
        for byte in piece.encode():
            state, change = steps.get(state << 8 | byte) or self.compile_step(state, byte)
            total += change
        return total

    def count_pieces(self, text: str) -> int:
        """Tokens of a text that begins and ends at piece boundaries."""
        pieces, counts = word_pieces(text), self.counts
        try:
            return sum(map(counts.__getitem__, pieces))
        except KeyError:
            new = {p: self.count_piece(p) for p in set(pieces).difference(counts)}
        total = sum([new[p] if p in new else counts[p] for p in pieces])
        if len(counts) + len(new) > MEMO_PIECES:
            counts.clear()
        counts.update((p, n) for p, n in new.items() if len(p) <= LONGEST_MEMO)
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = CERTAIN_BOUNDARY.search(chunk)
        if not first:
            return ChunkMap(chunk, None, "")
        a, b = first.start(), LAST_CERTAIN_BOUNDARY.search(chunk).start()
        return ChunkMap(chunk[:a], self.count_pieces(chunk[a:b]), chunk[b:])

    def join(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        seam = (a.after if a.count is not None else a.before) + b.before
        # Chunks may meet exactly at a certain boundary, or at one that only both together show.
        inner = self.chunk_map(seam)
        if a.count is None and b.count is None:
            return inner
        if a.count is None:
            return ChunkMap(seam, b.count, b.after) if inner.count is None else ChunkMap(
                inner.before, inner.count + self.count_pieces(inner.after) + b.count, b.after)
        if b.count is None:
            return ChunkMap(a.before, a.count, seam) if inner.count is None else ChunkMap(
                a.before, a.count + self.count_pieces(inner.before) + inner.count, inner.after)
        return ChunkMap(a.before, a.count + self.count_pieces(seam) + b.count, b.after)

    def count_plain(self, text: str) -> int:
        if len(text) <= CHUNK:
            return self.count_pieces(text)
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.join(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self.count_pieces(whole.before) + (whole.count or 0) + self.count_pieces(whole.after)

    def count(self, text: str) -> int:
        """Tokens of a text; the tokenizer's special strings count as one token each."""
        if not any(s in text for s in self.special):
            return self.count_plain(text)
        parts = regex.split("|".join(map(regex.escape, self.special)), text)
        return len(parts) - 1 + sum(map(self.count_plain, parts))


def with_token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document; NULL texts count as empty."""

    def counted(batches):
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = TokenCounter(tokenizer_path)
        count = _counters[tokenizer_path].count
        for batch in batches:
            tokens = np.fromiter((count(t.as_py()) for t in batch.column(2)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    rows = texts(documents).select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "text")
    return rows.mapInArrow(counted, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return with_token_counts(read_documents(spark, tables_dir), default_tokenizer()).withColumn("over_limit", F.col("n_tokens") > 512)
