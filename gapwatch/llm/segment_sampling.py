"""Sampled SentencePiece segmentations, the best of a perturbed search without replacement.

All ways to cut a text into vocabulary pieces form a lattice.  A piece's weight
follows its rank in the vocabulary by Zipf's law, since a BPE model stores ranks,
not probabilities; ``SMOOTHING`` flattens the weights.  Every segmentation gets
its log-probability plus Gumbel noise, and the ``samples`` largest are returned:
that is sampling without replacement.

The noise is never drawn for each segmentation.  An A-star search draws the
maximum of a whole region of the lattice at once: the best segmentation of a
region is an ordinary sample from it, and what is left splits at each of its
pieces into smaller regions, whose maxima lie below it.  The next segmentation
comes from the region with the largest maximum.  The maximum of what remains in
the end is the threshold for the inclusion scores.  The noise is bounded, so only
splits near the start of a long text can hold a maximum; the others are not drawn.

Randomness depends on ``doc_id`` and the seed only, not on how rows are dealt.
A text with fewer segmentations than asked for gives all it has; an empty or
NULL text gives one without pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gapwatch.llm.common import read_documents, texts

SMOOTHING = 0.5
SPACE = "▁"
RARE = 1e-6**SMOOTHING
# So many characters share a lattice, which takes up to a few hundred bytes for each.
CHARACTERS = 1 << 16
# So many decoded segmentations are handed on at a time.
ROWS = 256
# ``gumbel`` returns no larger number.
LARGEST = 36.8
# Most searches look no further into a text than so many pieces.
NEAR = 256
SHADES = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def mixed(x: np.ndarray, part: np.ndarray | int, shade: np.uint64) -> np.ndarray:
    x = (x ^ np.asarray(part).astype(np.uint64)) * shade
    x ^= x >> np.uint64(32)
    return x


def number(x: np.ndarray) -> np.ndarray:
    x = x * SHADES[1]
    x ^= x >> np.uint64(29)
    return (x >> np.uint64(11)) * 2.0**-53


def chance(*parts: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on all parts."""
    x = np.zeros(1, np.uint64)
    for part, shade in zip(parts, SHADES):
        x = mixed(x, part, shade)
    return number(x)


def single_chance(*parts: int) -> float:
    """The number that ``chance`` gives for single parts, without the cost of arrays."""
    x = 0
    for part, shade in zip(parts, map(int, SHADES)):
        x = (x ^ part) * shade & 0xFFFFFFFFFFFFFFFF
        x ^= x >> 32
    x = x * int(SHADES[1]) & 0xFFFFFFFFFFFFFFFF
    return ((x ^ x >> 29) >> 11) * 2.0**-53


def gumbel(u: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(np.clip(u, 1e-300, 1 - 2.0**-53)))


def units_of(text: str) -> list[str]:
    """A piece holds the space sign at its start only, so a text's lattice is a row of small ones."""
    first, *rest = text.split(SPACE)
    return ([first] if first else []) + [SPACE + part for part in rest]


class Vocabulary:
    """The pieces of a model as a trie in a hashed table of steps, with their weights."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        steps, pieces, self.longest = {}, {}, 1
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i) or SPACE in piece[1:]:
                continue
            node = 0
            for code in map(ord, piece):
                node = steps.setdefault(node << 21 | code, len(steps) + 1)
            pieces[node] = i
            self.longest = max(self.longest, len(piece))
        self.shift = np.uint64(62 - len(steps).bit_length())
        self.steps = np.full(1 << 64 - int(self.shift), -1, np.int64)
        self.child = np.zeros(len(self.steps), np.int32)
        left, child = np.array(list(steps), np.int64), np.array(list(steps.values()), np.int32)
        slots = self.slots(left)
        while len(left):
            free = self.steps[slots] < 0
            self.steps[slots[free]] = left[free]
            placed = self.steps[slots] == left
            self.child[slots[placed]] = child[placed]
            left, child, slots = left[~placed], child[~placed], (slots[~placed] + 1) % len(self.steps)
        self.piece = np.full(len(steps) + 1, -1, np.int32)
        self.piece[list(pieces)] = list(pieces.values())
        scores = np.array([model.get_score(i) for i in range(self.size)])
        self.weight = (0.1 / (2.7 - scores)) ** SMOOTHING

    def slots(self, steps: np.ndarray) -> np.ndarray:
        """Where the search for each step begins in the table."""
        return (steps.view(np.uint64) * SHADES[0] >> self.shift).view(np.int64)

    def follow(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the steps exist, and the nodes that those lead to."""
        slots = self.slots(steps)
        there = self.steps[slots]
        known = there == steps
        missed = np.flatnonzero(~known & (there >= 0))
        while len(missed):
            slots[missed] = (slots[missed] + 1) % len(self.steps)
            there = self.steps[slots[missed]]
            known[missed] = there == steps[missed]
            missed = missed[(there != steps[missed]) & (there >= 0)]
        return known, self.child[slots[known]].astype(np.int64)


class Lattice:
    """The lattices of distinct units; a state is a place in one of them.

    ``upto[s, d]`` is the chance that the piece from state s has at most d + 1
    characters, and an edge is numbered ``s * longest + d``.
    """

    def __init__(self, vocabulary: Vocabulary, units: list[str]):
        self.vocabulary = vocabulary
        codes = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.array([len(u) for u in units], np.int64)
        ends = np.cumsum(sizes)
        self.state = dict(zip(units, (ends - sizes).tolist()))
        self.rest = np.repeat(ends, sizes) - np.arange(len(codes))
        found, at, node = [], np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for depth in range(vocabulary.longest):
            inside = self.rest[at] > depth
            at, step = at[inside], node[inside] << 21 | codes[at[inside] + depth]
            known, node = vocabulary.follow(step)
            at = at[known]
            pieces = vocabulary.piece[node]
            ends_here = pieces >= 0
            found.append((at[ends_here], pieces[ends_here]))
        self.longest = max([1, *(depth + 1 for depth, (at, _) in enumerate(found) if len(at))])
        self.piece = np.full((len(codes), self.longest), -1, np.int32)
        weights = np.zeros((len(codes), self.longest))
        for depth, (at, pieces) in enumerate(found[: self.longest]):
            self.piece[at, depth] = pieces
            weights[at, depth] = vocabulary.weight[pieces]
        # An unknown character is an edge of its own, which stands for its bytes.
        strange = np.flatnonzero(self.piece[:, 0] < 0)
        self.piece[strange, 0] = vocabulary.size + codes[strange]
        weights[strange, 0] = RARE
        # The weight of all ways from a state to its unit's end, one place further from the end each time.
        total, depths = np.ones(len(codes) + self.longest + 1), np.arange(1, self.longest + 1)
        for rest in range(1, int(sizes.max(initial=0)) + 1):
            places = ends[sizes >= rest] - rest
            width = min(rest, self.longest)
            onward = total[places[:, None] + depths[:width]]
            if rest <= self.longest:
                onward[:, -1] = 1
            ways = weights[places, :width] * onward
            sums = ways.sum(axis=1)
            ways /= sums[:, None]
            weights[places, :width] = ways
            total[places] = sums
            if rest >= 2 * self.longest and rest % self.longest == 0:
                # Only ratios matter from here on; long units would leave the range of numbers.
                total[places[:, None] + depths - 1] /= sums[:, None]
        self.upto = np.cumsum(weights, axis=1, out=weights)
        self.upto[:, -1] = 1

    def after(self, edges: np.ndarray) -> np.ndarray:
        """The state behind each edge, or -1 at the end of a unit."""
        states, depth = np.divmod(edges, self.longest)
        return np.where(depth + 1 < self.rest[states], states + depth + 1, -1)

    def walk(self, states: np.ndarray, seeds: np.ndarray, places: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample a path from each state to its unit's end: edges, the index of the state that each belongs to, and log-probabilities."""
        own, steps, sizes = np.arange(len(states)), [], np.zeros(len(states), np.int64)
        x = mixed(mixed(mixed(np.zeros(1, np.uint64), seeds, SHADES[0]), places, SHADES[1]), turn, SHADES[2])
        while len(states):
            upto = self.upto[states]
            depth = (upto > number(mixed(x, len(steps), SHADES[3]))[:, None]).argmax(axis=1)
            at = np.arange(0, upto.size, self.longest) + depth
            upto = upto.reshape(-1)
            steps.append((own, states * self.longest + depth, upto[at] - np.where(depth, upto[at - 1], 0)))
            sizes[own] += 1
            states = self.after(steps[-1][1])
            alive = np.flatnonzero(states >= 0)
            states, own, x = states[alive], own[alive], x[alive]
        starts = np.cumsum(sizes) - sizes
        path, p = np.empty(int(sizes.sum()), np.int64), np.empty(int(sizes.sum()))
        for level, (own, edges, chances) in enumerate(steps):
            at = starts[own] + level
            path[at], p[at] = edges, chances
        return path, np.repeat(np.arange(len(sizes)), sizes), np.log(p)

    def onward(self, edge: int, seed: int, place: int, turn: int) -> tuple[list[int], list[float]]:
        """Sample a single path from behind an edge to its unit's end: edges and probabilities."""
        state, depth = divmod(edge, self.longest)
        end, path, p = state + int(self.rest[state]), [], []
        state += depth + 1
        while state < end:
            upto = self.upto[state].tolist()
            depth = bisect_right(upto, single_chance(seed, place, turn, len(path)))
            path.append(state * self.longest + depth)
            p.append(upto[depth] - (upto[depth - 1] if depth else 0))
            state += depth + 1
        return path, p

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids along a path; a character outside the vocabulary gives its bytes."""
        pieces, size, spelled = self.piece.reshape(-1)[edges], self.vocabulary.size, self.vocabulary.bytes
        strange = pieces >= size
        plain = strange & (pieces < size + 128)
        pieces[plain] = spelled[pieces[plain] - size]
        if plain.sum() == strange.sum():
            return pieces
        parts = [[p] if p < size else spelled[list(chr(p - size).encode())].tolist() for p in pieces.tolist()]
        return np.array([i for ids in parts for i in ids], np.int32)


class Region:
    """A segmentation and, for each piece that can hold it, the maximum of what else could follow there."""

    def __init__(self, edges, owners, log_p, value: float, begin: int, seed: int, turn: int, samples: int, noise: np.ndarray):
        self.edges, self.owners, self.each = edges, owners, log_p
        self.log_p = float(log_p.sum())
        self.taken = {}
        # What follows a piece has no more mass than the way to it. Where that is too little to beat as many others
        # as the search can use up, whatever the noise, the rest of the text doesn't count.
        end = min(len(noise), len(edges))
        while True:
            near = log_p[:end]
            ways = near.cumsum()
            self.before = ways - near
            with np.errstate(divide="ignore"):
                mass = self.before + np.log(-np.expm1(np.minimum(near, 0)))
            mass[:begin] = -np.inf
            mass += noise[:end]
            if end == len(edges) or ways[-1] + LARGEST < np.sort(mass)[-samples]:
                break
            end = min(2 * end, len(edges))
            noise = gumbel(chance(seed, np.arange(end), turn, 7))
        self.maxima = -np.logaddexp(-value, -mass)
        self.choose()

    def choose(self) -> None:
        """Find the piece with the largest maximum."""
        self.at = int(self.maxima.argmax()) if len(self.maxima) else 0
        self.top = float(self.maxima[self.at]) if len(self.maxima) else -np.inf


def best_segmentations(lattice: Lattice, draws: list[tuple[np.ndarray, np.ndarray, np.ndarray]], seed: int, samples: int) -> tuple[list[Region], float]:
    """The segmentations with the largest perturbed log-probabilities, and the largest value left out.

    ``draws`` has one independent sample of the whole text for each turn.
    """
    noise = gumbel(chance(seed, np.arange(max(NEAR, samples)), np.arange(samples)[:, None], 7))
    top = float(gumbel(single_chance(seed, 1, 2, 3)))
    found = [Region(*draws[0], top, 0, seed, 0, samples, noise[0])]
    turn = 0
    while True:
        base = max(found, key=lambda r: r.top)
        threshold = base.top
        turn += 1
        if turn == samples or threshold == -np.inf:
            return found, threshold
        i = base.at
        state, first = divmod(int(base.edges[i]), lattice.longest)
        taken = base.taken.setdefault(i, [first])
        upto = lattice.upto[state].tolist()
        p = [0.0 if d in taken else b - a for d, (a, b) in enumerate(zip([0.0, *upto], upto))]
        sums = list(accumulate(p))
        # The last piece with a chance takes what rounding leaves.
        depth = min(bisect_right(sums, single_chance(seed, i, turn, 11) * sums[-1]), max(d for d, x in enumerate(p) if x))
        edge = state * lattice.longest + depth
        # The rest of the unit is sampled anew, the units after it come from this turn's draw.
        unit = base.owners[i]
        path, chances = lattice.onward(edge, seed, i, 1000 + turn)
        later = draws[turn][1].searchsorted(unit, side="right")
        parts = [edge, *path], [unit] * (len(path) + 1), np.log([p[depth], *chances])
        joined = [np.concatenate([old[:i], part, new[later:]]) for old, part, new in zip((base.edges, base.owners, base.each), parts, draws[turn])]
        found.append(Region(*joined, threshold, i + 1, seed, turn, samples, noise[turn]))
        taken.append(depth)
        p[depth] = 0.0
        left = base.before[i] + np.log(sum(p)) if sum(p) > 1e-14 else -np.inf
        base.maxima[i] = -np.logaddexp(-threshold, -(left + gumbel(single_chance(seed, i, turn, 12))))
        base.choose()


def sample_segmentations(documents: DataFrame, model_path: str, samples: int = 3, seed: int = 0) -> DataFrame:
    """``doc_id, sample, ids, log_p, log_inclusion``: distinct segmentations of every document.

    ``log_inclusion`` is the log of the chance that a segmentation beats the
    threshold, by whose inverse an average over the samples is weighted.
    """

    def sampled(batches):
        vocabulary = Vocabulary(model_path)

        def group(rows):
            units = [units_of(text) for _, text in rows]
            lattice = Lattice(vocabulary, list(set().union(*units)))
            sizes = np.array([len(u) for u in units])
            states = np.array([lattice.state[u] for own in units for u in own], np.int64)
            keys = [zlib.crc32(f"{seed} {doc_id}".encode()) for doc_id, _ in rows]
            ends = np.cumsum(sizes)
            places = np.arange(len(states)) - np.repeat(ends - sizes, sizes)
            draws = [lattice.walk(states, np.repeat(np.array(keys, np.uint64), sizes), places, turn) for turn in range(samples)]
            cuts = [np.searchsorted(owners, [0, *ends]) for _, owners, _ in draws]
            out = []
            for i, (doc_id, _) in enumerate(rows):
                own = [tuple(part[c[i] : c[i + 1]] for part in draw) for draw, c in zip(draws, cuts)]
                found, threshold = best_segmentations(lattice, own, keys[i], samples)
                for n, region in enumerate(found):
                    inclusion = float(np.log(-np.expm1(-np.exp(x)))) if (x := region.log_p - threshold) > -30 else x
                    out.append((doc_id, n, lattice.ids(region.edges), region.log_p, inclusion))
            columns = list(zip(*out))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in columns[2]])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(columns[2]).astype(np.int32)))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), ids, pa.array(columns[3]), pa.array(columns[4])],
                ["doc_id", "sample", "ids", "log_p", "log_inclusion"])

        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append((doc_id, vocabulary.model.normalize(text.as_py())))
                size += len(rows[-1][1])
                if size >= CHARACTERS:
                    yield group(rows)
                    rows, size = [], 0
            if rows:
                yield group(rows)

    rows = texts(documents)
    return rows.withColumn("doc_id", rows.doc_id.cast("bigint")).mapInArrow(
        sampled, "doc_id bigint, sample int, ids array<int>, log_p double, log_inclusion double")


def decode_segmentations(segmentations: DataFrame, model_path: str) -> DataFrame:
    """``segmentations`` with the ``text`` that each one spells."""
    at = segmentations.columns.index("ids")

    def decoded(batches):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        for batch in batches:
            # Texts go on in small parts; those of a whole batch would be held several times over.
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                spelled = [model.decode(ids.values.to_numpy().tolist()) for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spelled, pa.string())], [*part.schema.names, "text"])

    return segmentations.mapInArrow(decoded, StructType([*segmentations.schema, StructField("text", StringType())]))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three distinct sampled segmentations of every document, each with the digest of the text that it spells."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spelled = decode_segmentations(sample_segmentations(read_documents(spark, tables_dir), model_path), model_path)
    return spelled.withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")
