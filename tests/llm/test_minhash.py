"""Near-duplicate classes by shared shingles against a plain comparison of all pairs of made-up texts."""

import itertools
import random

import pytest

import gapwatch.llm.minhash_dedup as minhash
from gapwatch.llm.minhash_dedup import near_duplicates, search_limits


def shingle_set(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_classes(rows, n, percent):
    """Size and class of each row, from all pairs."""
    sets = [shingle_set(text, n) for _, text in rows]
    lead = list(range(len(rows)))

    def find(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            lead[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((str(doc_id), len(sets[i]), smallest.get(find(i))) for i, (doc_id, _) in enumerate(rows))


def edited_texts(seed):
    """Groups of texts with a few words changed, some right at the limit, with a passage that all share."""
    chance = random.Random(seed)
    rows, passage = [], " ".join(f"p{i}" for i in range(40))
    for group in range(12):
        words = [f"w{chance.randrange(3000)}" for _ in range(chance.choice([3, 20, 60, 200]))]
        for _ in range(chance.choice([1, 2, 15])):
            own = list(words)
            for _ in range(chance.randrange(1 + len(words) // 20)):
                own[chance.randrange(len(own))] = f"new{chance.randrange(10**6)}"
            rows.append((len(rows), " ".join(own) + (f" {passage}" if group % 2 else "")))
    # 17 of 20 shingles in common is exactly 85 %.
    rows += [(len(rows), " ".join(f"e{i}" for i in range(22))), (len(rows) + 1, " ".join(f"e{i}" for i in range(19)))]
    return rows


@pytest.mark.parametrize("block", [4096, 5])
def test_classes_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "POSTED", block)
    monkeypatch.setattr(minhash, "COMPARED", block * 200)
    rows = edited_texts(block)
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  TWO"), (1004, "one two"), (None, "alone here today"), (1005, "ÄÖ äö x")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "doc_id long, text string, component string, post int")
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in near_duplicates(table, 3, 85).collect())
    # Only A to Z are lower-cased, so these capitals stay.
    assert got == plain_classes([(i, t and t.replace("ÄÖ", "capitals")) for i, t in rows + odd], 3, 85)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_search_limits_follow_the_similarity():
    assert search_limits(100) == (1, 64)
    posted, least_equal = search_limits(85)
    assert 0.15**posted < 1e-8 and 30 < least_equal < 40
    assert search_limits(80)[1] < least_equal
