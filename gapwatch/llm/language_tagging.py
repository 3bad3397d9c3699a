"""Language of documents from a linear-chain conditional random field over their words.

Each word gets a score per language from learned weights of its affixes and
character n-grams (with the word's edges as characters) and of the word itself;
learned transitions say how readily a text switches language.  Forward-backward
gives every word's language given the whole text, and the document takes the
language with the largest share, which is also its confidence.

The weights are fitted on a bounded sample: ``SAMPLE_PER_LANGUAGE`` labelled
documents of each language, of each a run of at most ``SAMPLE_WORDS`` words from
anywhere in it.  Training texts are runs of several languages in a row, so that
the transitions see code-switching.  Predictions read whole texts and nothing
else.  A NULL text, or one without letters, is ``und`` with score 0; accents and
other marks count only after a letter.  Repeated rows are tagged as often as they
come.

Texts are read in groups of about ``GROUP_CHARS`` characters and longer ones in
pieces of that size, cut between words.  Word chains are cut into segments that
advance side by side.  Each segment first says how it would pass on any state;
with what its neighbours so hand over, forward-backward gives what it would over
the whole text.  Beside the text itself, a task holds a few bytes for each word of
the longest text.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents, texts

SAMPLE_PER_LANGUAGE, SAMPLE_WORDS = 400, 150
UNKNOWN = "und"
BUCKET_BITS = 16
GROUP_CHARS = 1 << 18
SEGMENT_WORDS, SLAB_WORDS = 128, 1 << 17
ROUNDS, BATCH_RUNS, RUNS_IN_ROW, RATE = 100, 96, 4, 0.5
PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# A multiplier for each place in a word, so that a word's sum depends on the order of its letters.
PLACES = np.random.default_rng(1).integers(1 << 31, size=64, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


@cache
def letters() -> np.ndarray:
    """For each code point: 1 for a letter, 2 for a mark, 0 for anything else."""
    kinds = {"L": 1, "M": 2}
    return np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)


def word_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts among the characters, buckets of the n-grams from each character, and of whole words."""
    codes = np.frombuffer(f"\n{text.lower()}\n\n\n".encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = letters()[codes]
    if (kinds == 2).any():
        # A mark belongs to the letter before it.
        base = np.maximum.accumulate(np.where(kinds == 2, 0, np.arange(len(kinds))))
        kinds = np.where(kinds == 2, kinds[base] == 1, kinds)
    codes = np.where(kinds == 1, codes, 0).astype(np.uint32)
    a, b, c, d = (codes[i : len(codes) - 3 + i] for i in range(4))
    starts = np.flatnonzero((a == 0) & (b != 0))
    shift = np.uint32(32 - BUCKET_BITS)
    two = a * PRIMES[0] + b * PRIMES[1]
    three = two + c * PRIMES[2]
    four = three + d * PRIMES[3]
    # An n-gram may begin or end at a word's edge, but not reach over it.  Bucket 0 has no weight.
    grams = np.stack([np.where(b != 0, (two ^ two >> 15) * PRIMES[2] >> shift, 0),
                      np.where((b != 0) & (a + c != 0), (three ^ three >> 15) * PRIMES[3] >> shift, 0),
                      np.where((b != 0) & (c != 0), (four ^ four >> 15) * PRIMES[0] >> shift, 0)])
    if not len(starts):
        return starts, grams, np.empty(0, np.uint32)
    place = np.arange(len(a)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(a)]])))
    words = np.add.reduceat(a * PLACES[place & 63], starts, dtype=np.uint32)
    return starts, grams, (words ^ words >> 15) * PRIMES[2] >> shift


class Model:
    """Weights of n-grams and words, and transitions between the languages."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.grams = np.zeros((1 << BUCKET_BITS, n), np.float32)
        self.words = np.zeros((1 << BUCKET_BITS, n), np.float32)
        self.steps = np.log(np.full((n, n), 0.05 / max(1, n - 1)) + np.eye(n) * (0.95 - 0.05 / max(1, n - 1)))

    def scores(self, text: str) -> np.ndarray:
        """A row of scores for each word of the text."""
        starts, grams, words = word_features(text)
        if not len(starts):
            return np.empty((0, len(self.languages)), np.float32)
        return self.word_scores(starts, grams, words)

    def word_scores(self, starts: np.ndarray, grams: np.ndarray, words: np.ndarray) -> np.ndarray:
        two, three, four = (self.grams.take(column, axis=0) for column in grams)
        return np.add.reduceat(two + three + four, starts) + self.words[words]


def side_by_side(lengths: np.ndarray):
    """For each place in a row of words: where that word is in the chains that have one, the longest chains first."""
    order = np.argsort(-lengths, kind="stable")
    first, longest = (np.cumsum(lengths) - lengths)[order], int(lengths.max(initial=0))
    running = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    return order, [first[:n] + t for t, n in enumerate(running)]


def normal(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=-1, keepdims=True)


def evidence_of(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)).astype(np.float64) + 1e-12


def forward_backward(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray, entering: np.ndarray | None = None,
                     leaving: np.ndarray | None = None, count_steps: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each word's distribution over the languages, and the expected number of each transition if asked for.

    ``scores`` has the words of all chains in a row.  ``entering`` and ``leaving``
    are what comes in from before and after each chain, if it is part of a text.
    """
    evidence, moves = evidence_of(scores), np.exp(steps)
    order, places = side_by_side(lengths)
    forward, expected = np.empty_like(evidence), np.zeros_like(steps)
    for t, at in enumerate(places):
        before = forward[at - 1] @ moves if t else 1.0 if entering is None else entering[order[: len(at)]]
        forward[at] = normal(before * evidence[at])
    backward = np.ones((len(lengths), scores.shape[1])) if leaving is None else leaving[order]
    marginals = np.empty_like(evidence)
    for t in range(len(places) - 1, -1, -1):
        at = places[t]
        n = len(at)
        marginals[at] = normal(forward[at] * backward[:n])
        if t:
            ahead = evidence[at] * backward[:n]
            if count_steps:
                pair = forward[at - 1][:, :, None] * moves * ahead[:, None, :]
                expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[:n] = normal(ahead @ moves.T)
    return marginals, expected


def passed_on(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each chain, a matrix that takes what enters it to what its last word says."""
    evidence, moves = evidence_of(scores), np.exp(steps)
    order, places = side_by_side(lengths)
    through = np.empty((len(lengths), *steps.shape))
    for t, at in enumerate(places):
        n = len(at)
        now = (through[:n] @ moves if t else np.eye(len(steps))) * evidence[at][:, None, :]
        through[:n] = now / now.sum(axis=(1, 2), keepdims=True)
    out = np.empty_like(through)
    out[order] = through
    return out


def slabs(lengths: np.ndarray):
    """Runs of chains with about ``SLAB_WORDS`` words: which chains, and where their words are."""
    ends = np.cumsum(lengths)
    cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(SLAB_WORDS, ends[-1] if len(ends) else 0, SLAB_WORDS)), [len(lengths)]]))
    for a, b in zip(cuts, cuts[1:]):
        yield slice(a, b), slice(ends[a] - lengths[a], ends[b - 1])


def mean_marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the mean of its words' distributions and of each word's largest probability."""
    parts = -(-lengths // SEGMENT_WORDS)
    text = np.repeat(np.arange(len(lengths)), parts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    own = np.minimum(lengths[text] - place * SEGMENT_WORDS, SEGMENT_WORDS)
    entering, leaving = np.ones((2, len(text), len(steps)))
    if len(text) > np.count_nonzero(parts):
        moves = np.exp(steps)
        through = np.concatenate([passed_on(scores[words], own[chains], steps) for chains, words in slabs(own)])
        for i in np.flatnonzero(place):
            entering[i] = normal(normal(entering[i - 1] @ through[i - 1]) @ moves)
        for i in np.flatnonzero(place)[::-1]:
            leaving[i - 1] = normal(moves @ normal(through[i] @ leaving[i]))
    sums, certain = np.zeros((len(lengths), len(steps))), np.zeros(len(lengths))
    for chains, words in slabs(own):
        marginals, _ = forward_backward(scores[words], own[chains], steps, entering[chains], leaving[chains])
        owner = np.repeat(text[chains], own[chains])
        for i in range(len(steps)):
            sums[:, i] += np.bincount(owner, marginals[:, i], len(lengths))
        certain += np.bincount(owner, marginals.max(axis=1, initial=0), len(lengths))
    words = np.maximum(lengths, 1)
    return sums / words[:, None], certain / words


def fit(runs: list[tuple[str, str]], seed: int = 7) -> Model:
    """Fit a model to ``(language, run of words)`` pairs by gradient steps on the likelihood."""
    languages = sorted({language for language, _ in runs})
    model, chance = Model(languages), np.random.default_rng(seed)
    if len(languages) < 2:
        return model
    features = [(languages.index(language), *word_features(text)) for language, text in runs]
    features = [f for f in features if len(f[1])]
    by_language = [[f for f in features if f[0] == i] for i in range(len(languages))]
    squares = [np.full_like(w, 1e-6) for w in (model.grams, model.words, model.steps)]
    for _ in range(ROUNDS):
        chosen = [own[chance.integers(len(own))] for i in chance.integers(len(languages), size=BATCH_RUNS) if (own := by_language[i])]
        sizes = [len(f[1]) for f in chosen]
        scores = np.concatenate([model.word_scores(*f[1:]) for f in chosen])
        truth = np.repeat([f[0] for f in chosen], sizes)
        lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), RUNS_IN_ROW))
        marginals, expected = forward_backward(scores, lengths, model.steps, count_steps=True)
        wrong = np.eye(len(languages))[truth] - marginals
        inner = np.ones(len(truth), bool)
        inner[np.cumsum(lengths) - lengths] = False
        seen = np.zeros_like(model.steps)
        np.add.at(seen, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
        grams, words, at = np.zeros_like(model.grams), np.zeros_like(model.words), 0
        pushes = []
        for (_, starts, g, _), n in zip(chosen, sizes):
            own = np.repeat(wrong[at : at + n], np.diff(np.append(starts, g.shape[1])), axis=0)
            pushes.append((g[:, starts[0] :], own.T))
            at += n
        places, pull = (np.concatenate(x, axis=1) for x in zip(*pushes))
        used = np.concatenate([f[3] for f in chosen])
        for i in range(len(languages)):
            words[:, i] = np.bincount(used, wrong[:, i], len(words))
            for column in places:
                grams[:, i] += np.bincount(column, pull[i], len(grams))
        grams[0] = 0
        for weights, change, square in zip((model.grams, model.words, model.steps), (grams, words, seen - expected), squares):
            change = change / len(truth)
            square += change**2
            weights += RATE * change / np.sqrt(square)
    return model


def training_runs(documents: DataFrame, may_learn: Column) -> list[tuple[str, str]]:
    """The bounded sample that the model is fitted on, the same for the same documents."""
    labelled = documents.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Rows drawn by a share of their language's count are hardly more than the sample, however common the language is.
    # There is one count for each language, far less than the sample and the model hold of it.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    drawn = labelled.select("doc_id", "lang", draw.alias("draw")).join(F.broadcast(counts), "lang").where(F.col("draw") * F.col("n") < 1.3 * SAMPLE_PER_LANGUAGE)
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_PER_LANGUAGE)
    words = F.split("text", r"\s+")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.size(words) - SAMPLE_WORDS, F.lit(0)) + 1).cast("int") + 1
    # As many rows as the sample may have: a bound set by the parameters and the number of languages.
    runs = labelled.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    rows = runs.select("doc_id", "lang", F.array_join(F.slice(words, start, SAMPLE_WORDS), " ").alias("run")).collect()
    return [(r.lang, r.run) for r in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.run))]


def pieces(text: str) -> list[str]:
    """The text in pieces of at most ``GROUP_CHARS`` characters, cut between words; a longer word is cut too."""
    out, start, kinds = [], 0, letters()
    while len(text) - start > GROUP_CHARS:
        end = start + GROUP_CHARS
        while end > start and kinds[ord(text[end])] and kinds[ord(text[end - 1])]:
            end -= 1
        end = end if end > start else start + GROUP_CHARS
        out.append(text[start:end])
        start = end
    return [*out, text[start:]]


def group_scores(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Scores of the words of all texts in a row, and how many each text has."""
    lowered = [t.lower() for t in texts]
    starts, grams, words = word_features("\n".join(lowered))
    ends = np.cumsum([len(t) + 1 for t in lowered])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return model.word_scores(starts, grams, words) if len(starts) else np.empty((0, len(model.languages)), np.float32), counts


def text_groups(texts: list[str]):
    """Runs of texts with about ``GROUP_CHARS`` characters together."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def tagged_batch(model: Model, text: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of each text, its share among the text's words, and how certain the words' own languages are.

    The certainty is the mean of each word's largest probability, so it is high for a clean text in several languages.
    """
    names, shares, certainties = [], [np.empty(0)], [np.empty(0)]
    for group in text_groups([t or "" for t in text.to_pylist()]):
        if len(group) > 1:
            scores, lengths = group_scores(model, group)
        else:
            scores = np.concatenate([group_scores(model, [piece])[0] for piece in pieces(group[0])])
            lengths = np.array([len(scores)])
        means, certainty = mean_marginals(scores, lengths, model.steps)
        known = (lengths > 0) & bool(model.languages)
        names += [model.languages[row.argmax()] if k else UNKNOWN for row, k in zip(means, known)]
        shares.append(np.where(known, np.clip(means.max(axis=1, initial=0), 0, 1), 0.0))
        certainties.append(np.where(known, np.clip(certainty, 0, 1), 0.0))
    return names, np.concatenate(shares), np.concatenate(certainties)


def tag_languages(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def tagged(batches):
        for batch in batches:
            names, scores, _ = tagged_batch(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = texts(documents)
    return rows.mapInArrow(tagged, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_known_languages(documents: DataFrame, model: Model, least_certainty: float = 0.5) -> DataFrame:
    """The documents whose words have known languages with at least ``least_certainty``, all columns as they were.

    A text may switch between languages as long as it is clear which words are in which.
    """
    shared, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index("text")

    def kept(batches):
        for batch in batches:
            names, _, certainty = tagged_batch(shared.value, batch.column(at))
            yield batch.filter(pa.array((np.array(names, object) != UNKNOWN) & (certainty >= least_certainty), pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, chosen by id, is never learned from."""
    documents = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(training_runs(documents, ~held_out))
    return tag_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
