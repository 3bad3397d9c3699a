"""Shards, winnowing and near-duplicates against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gapwatch.llm import simhash_dedup, winnowing
from gapwatch.llm.sharding import shard_documents
from gapwatch.llm.simhash_dedup import covering_masks, finer_masks, keep_one_of_each, near_duplicates, near_links, signed, simhash
from gapwatch.llm.winnowing import GRAM, WINDOW, edited, fingerprint_documents, fingerprint_likeness, gram_hashes, winnow
from tests.llm.samples import ODD


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_have_nearly_equal_bytes_even_with_a_hot_text(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a hot text " * 10).otherwise(F.repeat(F.col("id").cast("string"), F.lit(20))).alias("text"))
    out = shard_documents(rows, 8).collect()
    sizes = Counter()
    for r in out:
        sizes[r.shard] += r.size
    assert sorted(r.document.doc_id for r in out) == list(range(6000)) and sorted(sizes) == list(range(8))
    assert max(sizes.values()) <= 1.05 * min(sizes.values())
    check_slots(out)


def test_odd_documents_get_shards(odd_documents, no_documents):
    out = shard_documents(odd_documents, 8).collect()
    assert Counter((r.document.doc_id, r.document.text) for r in out) == Counter(ODD)
    check_slots(out)
    assert shard_documents(no_documents).count() == 0


def winnow_slowly(text):
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if len(codes) < GRAM:
        codes = np.concatenate([np.full(GRAM - len(codes), 0x110000, np.uint32), codes])
    h = [int(gram_hashes(codes[i : i + GRAM])[0]) for i in range(len(codes) - GRAM + 1)]
    out = []
    for i in range(max(1, len(h) - WINDOW + 1)):
        least = min(h[i : i + WINDOW])
        place = max(i + k for k, x in enumerate(h[i : i + WINDOW]) if x == least)
        if not out or out[-1][1] != place:
            out.append((least, place))
    return out


@pytest.mark.parametrize("block", [50, 1 << 20])
def test_winnowing_keeps_the_rightmost_minimum_of_each_window(monkeypatch, block):
    monkeypatch.setattr(winnowing, "BLOCK", block)
    chance = random.Random(block)
    for n in (1, GRAM - 1, GRAM, GRAM + WINDOW - 1, GRAM + WINDOW, 700):
        for letters in ("ab", "abcdefgñ😀"):
            text = "".join(chance.choice(letters) for _ in range(n))
            assert list(zip(*(x.tolist() for x in winnow(text)))) == winnow_slowly(text)


def test_each_document_is_compared_with_the_next(odd_documents, no_documents):
    rows = fingerprint_likeness(odd_documents).collect()
    order = sorted(((i, t or "") for i, t in ODD), key=lambda r: (-(r[0] or -1), r[1]))
    expected = []
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        expected.append((i, len(text), hashlib.sha256(edited(text, following).encode()).hexdigest()))
    assert Counter(tuple(r)[:3] for r in rows) == Counter(expected)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert fingerprint_likeness(no_documents).count() == 0


def test_fingerprints_come_with_their_positions(odd_documents):
    kept = Counter((i, *map(tuple, zip(*winnow_slowly(t)))) if t else (i, (), ()) for i, t in ODD)
    assert Counter((r.doc_id, tuple(r.hashes), tuple(r.positions)) for r in fingerprint_documents(odd_documents).collect()) == kept
    rows = fingerprint_likeness(odd_documents).collect()
    assert Counter((r.doc_id, tuple(int(r.fingerprint[i : i + 8], 16) for i in range(0, len(r.fingerprint), 8)), tuple(r.positions)) for r in rows) == kept


def test_simhash_counts_every_shingle():
    words = "the quick The quick brown the quick the quick brown".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash("the quick The quick\nbrown the quick the quick brown", 4) == expected
    assert simhash(" \n", 4) == 0 and simhash("One", 4) == xxhash.xxh64_intdigest("one", 42)


def test_some_mask_hides_any_four_bits():
    chance, masks = random.Random(1), covering_masks(4)
    for _ in range(3000):
        bits = sum(1 << b for b in chance.sample(range(64), 4))
        hiding = [m for m in masks if not m & bits]
        assert hiding and any(not f & bits for f in finer_masks(hiding[0], 4))


@pytest.mark.parametrize("bucket_bits", [11, 4])
def test_all_near_fingerprints_are_joined(spark, monkeypatch, bucket_bits):
    monkeypatch.setattr(simhash_dedup, "BUCKET_BITS", bucket_bits)
    monkeypatch.setattr(simhash_dedup, "BUCKET", 1 << bucket_bits)
    chance, values = random.Random(2), set()
    for _ in range(12):
        value = chance.getrandbits(64)
        for _ in range(20):
            values.add(value)
            for b in chance.sample(range(64), chance.randint(1, 6)):
                value ^= 1 << b
    values = sorted(values)
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 4:
                group[root(a)] = root(b)
    links = near_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), 4).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4 or root(r.a % 2**64) == root(r.b % 2**64) for r in links)
    found = {v: v for v in values}

    def found_root(v):
        while found[v] != v:
            v = found[v]
        return v

    for r in links:
        found[found_root(r.a % 2**64)] = found_root(r.b % 2**64)
    assert len({(root(v), found_root(v)) for v in values}) == len({root(v) for v in values}) == len({found_root(v) for v in values})


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == len(ODD)
    classes = {r.doc_id: r.component_id for r in rows}
    assert classes[8] == classes[7] == 7 and classes[4] == classes[3] == classes[2] == 2
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(classes.values()))
    assert near_duplicates(no_documents).count() == 0 and keep_one_of_each(no_documents).count() == 0


def test_different_texts_that_share_an_id_are_kept(spark):
    # Made up: ids that are missing, or given to two texts.
    rows = [(None, "one two three four five"), (None, "six seven eight nine ten"), (None, "red green blue white black"), (None, "red green blue white black"),
            (4, "north south east west up"), (4, "spring summer autumn winter again"), (3, "spring summer autumn winter again"), (5, "one two three four five")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(5, rows[0][1]), rows[1], rows[2], rows[4], rows[6]])
