"""Token files, packing and token counts against the tokenizer itself."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gapwatch.llm import subwords, token_counts
from gapwatch.llm.packing import pack_documents, pack_lengths, packed_documents
from gapwatch.llm.subwords import encoder
from gapwatch.llm.token_counts import TokenCounter, with_token_counts
from gapwatch.llm.token_files import read_token_files, token_file_digest, write_token_files
from tests.llm.samples import ODD, TOKENIZER


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, odd_documents, library, tmp_path):
    write_token_files(odd_documents, str(tmp_path / "tokens"), TOKENIZER)
    rows = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD), key=lambda i: i or 0)
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        at += r.n_tokens
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((i, (*library(t), 0)) for i, t in ODD)


def test_checksums_are_those_of_the_ids(spark, odd_documents, library, tmp_path, monkeypatch):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(TOKENIZER))

    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    texts = dict(ODD)
    assert Counter((r.doc_id, r.ids_crc32) for r in token_file_digest(spark, str(tmp_path)).collect()) == Counter((i, checksum([*library(t), 0])) for i, t in ODD)
    for r in packed_documents(spark, str(tmp_path)).collect():
        assert r.ids_crc32 == checksum([*library(texts[r.doc_id]), 2][r.start : r.start + r.length])


def test_texts_are_cut_like_the_tokenizer_does(library):
    chance, encode = random.Random(2), encoder(TOKENIZER).encode
    parts = [" ", " ", " ", "\n", "\t", "\u2003", "\x85", "\x1c", "a", "é", "1", ".", ",", "'s", "don't", "ª", "²", "word", "日本"]
    for _ in range(5000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 9)))
        assert encode(text) == np.array(library(text), "<u4").tobytes(), repr(text)


def test_a_full_memo_gives_the_same_ids(library, monkeypatch):
    monkeypatch.setattr(subwords, "MEMO_PIECES", 3)
    encode, text = subwords.PieceEncoder(TOKENIZER).encode, "one two, three four. five six seven eight nine ten " * 3
    assert encode(text) == np.array(library(text), "<u4").tobytes()


def test_packing_keeps_every_token_once(odd_documents, library):
    rows = pack_documents(odd_documents, TOKENIZER, capacity=100).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) <= 100 and (r.piece == 0 or r.length == 100)
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.ids))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    for doc_id, text in {i: t for i, t in ODD if i != 8}.items():
        assert [x for _, ids in sorted(documents[doc_id]) for x in ids] == [*library(text), 2]


def fewest(sizes, capacity, bins=()):
    """The fewest sequences, by trying everything."""
    if not sizes:
        return len(bins)
    tries = [fewest(sizes[1:], capacity, (*bins, sizes[0]))]
    for i in {b: i for i, b in enumerate(bins)}.values():
        if bins[i] + sizes[0] <= capacity:
            tries.append(fewest(sizes[1:], capacity, (*bins[:i], bins[i] + sizes[0], *bins[i + 1 :])))
    return min(tries)


def test_packing_plans_hold_all_pieces_and_stay_near_the_optimum():
    chance, extra = random.Random(5), 0
    for _ in range(60):
        sizes = [chance.randint(1, 12) for _ in range(8)]
        plan = pack_lengths(Counter(sizes), 12)
        assert Counter(x for group, n in plan for x in group * n) == Counter(sizes)
        assert all(sum(group) <= 12 for group, _ in plan)
        extra += sum(n for _, n in plan) - fewest(sorted(sizes, reverse=True), 12)
    assert extra <= 2


def test_token_counts_equal_the_tokenizers(odd_documents, library):
    rows = with_token_counts(odd_documents, TOKENIZER).collect()
    assert Counter(map(tuple, rows)) == Counter((i, len((t or "").encode()), len(library(t))) for i, t in ODD)


@pytest.mark.parametrize("chunk", [1, 3, 40])
def test_chunk_maps_join_to_the_whole_count(library, monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    counter, chance = TokenCounter(TOKENIZER), random.Random(chunk)
    for _ in range(60):
        text = "".join(chance.choice("aeionrst 'hl\n .,0é") for _ in range(120))
        assert counter.count(text) == len(library(text))


def test_empty_tables(no_documents, tmp_path, spark):
    write_token_files(no_documents, str(tmp_path / "none"), TOKENIZER)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert pack_documents(no_documents, TOKENIZER).count() == 0
    assert with_token_counts(no_documents, TOKENIZER).count() == 0
