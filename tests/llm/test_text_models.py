"""Quality rules, languages, personal data and sampled segmentations."""

import hashlib
import math
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from gapwatch.llm import segment_sampling as sampling
import gapwatch.llm.language_tagging as tagging
from gapwatch.llm.language_tagging import Model, fit, forward_backward, keep_known_languages, tag_languages, tagged_batch
from gapwatch.llm.personal_data import KINDS, PATTERNS, document_personal_data, find_personal_data, redact
from gapwatch.llm.quality_rules import judge_documents, keep_good, learn_rules, measured
from gapwatch.llm.segment_sampling import Lattice, Vocabulary, best_segmentations, decode_segmentations, sample_segmentations
from tests.llm.samples import ODD

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def counts_slowly(text):
    words, windows = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_document_counts(odd_documents):
    rows = measured(odd_documents).select("document.*", "n_words", "word_chars", "n_symbols", F.col("n_dup_lines"), "n_repeat_words").collect()
    assert Counter(tuple(r)[-5:] for r in rows) == Counter(counts_slowly(t or "") for _, t in ODD)


def test_learned_rules_separate_junk(spark):
    # Made up: every fifth document is junk full of signs.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(80)), lambda i: F.concat(F.lit("w"), F.col("doc_id") * 97 + i, F.when(F.col("doc_id") % 5 == 0, "$$").otherwise(""))), " ")
    documents = spark.range(1500).withColumnRenamed("id", "doc_id").withColumn("text", text)
    labels = documents.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    assert judge_documents(documents, labels).where(F.col("kept") == (F.col("document.doc_id") % 5 == 0)).count() == 0
    kept = keep_good(documents, labels)
    assert kept.columns == documents.columns and kept.count() == 1200


def test_a_candidate_that_fails_does_not_end_the_learning():
    # Long words gain most but catch good documents too; signs catch fewer, all of them bad.
    cells = [({"length": 1, "signs": 0}, prune, 2, 40) for prune in (False, True)]
    cells += [({"length": 0, "signs": 1}, prune, 0, 20) for prune in (False, True)] + [({"length": 0, "signs": 0}, prune, 300, 1) for prune in (False, True)]
    assert learn_rules({"length": [9.0], "signs": [0.0]}, cells) == [(("signs", ">", 0.0),)]


def test_rules_are_learned_from_few_labels(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    judged = judge_documents(spark.read.parquet(f"{path}/documents.parquet"), labels).select("document.doc_id", "rule", "base_failed").collect()
    quality = {r.doc_id: r.quality for r in labels.collect()}
    caught = Counter(quality.get(r.doc_id) for r in judged if r.rule is not None and not r.base_failed)
    assert caught[0] >= 10 and caught[1] <= 0.05 * caught[0]


def test_rules_without_labels(odd_documents, no_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_documents(odd_documents, labels).count() == len(ODD)
    assert keep_good(odd_documents, labels).count() == 0 and keep_good(no_documents, labels).count() == 0
    assert learn_rules({}, []) == []


def test_forward_backward_equals_the_sum_over_all_labellings():
    chance = np.random.default_rng(3)
    scores, steps, lengths = chance.normal(size=(7, 3)).astype(np.float32), chance.normal(size=(3, 3)), np.array([4, 0, 3])
    found, expected = forward_backward(scores, lengths, steps, count_steps=True)
    at, pairs = 0, np.zeros((3, 3))
    for n in lengths:
        total, sums, moves = 0.0, np.zeros((n, 3)), np.zeros((3, 3))
        for labels in np.ndindex(*[3] * n):
            weight = math.exp(sum(scores[at + i, y] for i, y in enumerate(labels)) + sum(steps[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            for i, y in enumerate(labels):
                sums[i, y] += weight
            for a, b in zip(labels, labels[1:]):
                moves[a, b] += weight
        if n:
            assert np.allclose(found[at : at + n], sums / total, atol=1e-5)
            pairs += moves / total
        at += n
    assert np.allclose(expected, pairs, atol=1e-5)


def test_languages_of_held_out_documents(spark, data_root, odd_documents, no_documents):
    from gapwatch.llm.language_tagging import document_languages

    path = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, path).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    model = fit([("en", "the cat and the dog"), ("de", "der hund und die katze")] * 3)
    tagged = {r.doc_id: r for r in tag_languages(odd_documents, model).collect()}
    assert all(tagged[i].lang_pred == "und" and tagged[i].score == 0 for i in (2, 3, 4, 10, 11))
    assert keep_known_languages(odd_documents, model).columns == odd_documents.columns
    assert tag_languages(no_documents, model).count() == 0 and tag_languages(odd_documents, fit([])).count() == len(ODD)


def random_model(languages=("de", "en", "es")):
    model, chance = Model(list(languages)), np.random.default_rng(3)
    model.grams[1:] = chance.normal(size=model.grams[1:].shape)
    return model


def test_texts_without_letters_have_no_language(spark):
    signs = ["❤️", "1️⃣", "\u0301", "12 + 3\u20e3", "", None]
    texts = pa.array([*signs, "e\u0301", "a 1️⃣"])
    names, scores, _ = tagged_batch(random_model(), texts)
    assert names[: len(signs)] == ["und"] * len(signs) and not scores[: len(signs)].any()
    assert "und" not in names[len(signs) :]


def test_groups_pieces_and_segments_do_not_change_the_result(monkeypatch):
    model, chance = random_model(), np.random.default_rng(4)
    texts = [" ".join("".join(chance.choice(list("abcdé"), chance.integers(1, 9))) for _ in range(n)) for n in (0, 1, 7, 300, 1000, 3)]
    whole = []
    for text in texts:
        scores = model.scores(text)
        marginals, _ = forward_backward(scores, np.array([len(scores)]), model.steps)
        whole.append(marginals.mean(axis=0).max() if len(scores) else 0)
    for group, segment, slab in ((1 << 19, 128, 1 << 17), (400, 5, 64), (50, 1, 3)):
        monkeypatch.setattr(tagging, "GROUP_CHARS", group)
        monkeypatch.setattr(tagging, "SEGMENT_WORDS", segment)
        monkeypatch.setattr(tagging, "SLAB_WORDS", slab)
        assert np.allclose(tagged_batch(model, pa.array(texts))[1], whole)
        assert all(len(g) == 1 or sum(map(len, g)) <= group for g in tagging.text_groups(texts))
        assert all("".join(tagging.pieces(t)) == t and max(map(len, tagging.pieces(t))) <= group for t in [*texts, "x" * 1000])


def test_clean_texts_in_several_languages_are_kept(spark):
    parts = {"en": "the cat and the dog with this house", "de": "der hund und die katze nicht das haus", "es": "el perro y los gatos con una casa"}
    model = fit([(language, part) for language, part in parts.items()] * 20)
    mixed = " ".join(f"{part} {part}" for part in parts.values())
    documents = spark.createDataFrame([(1, mixed), (2, parts["en"])], "doc_id long, text string")
    assert {r.doc_id: r.score for r in tag_languages(documents, model).collect()}[1] < 0.5
    assert keep_known_languages(documents, model).count() == 2
    # A model without weights leaves every word's language open.
    assert keep_known_languages(documents, Model(["de", "en", "es"])).count() == 0


# Made up: none of these belongs to anybody.
PERSONAL = [
    (1, "Ask a.b@mail.example.org or x@y, now."), (2, "call +1 (017) 555-7713 or +12 3"), (3, "host 10.1.2.3 not 10.1.2.300"),
    (4, "pay 4111 1111 1111 1111 not 4111-1111-1111-1112"), (5, None), (6, "a@b.c_d@e.f x@y.z@q.r 😀 +1 212 555 01234 1.2.3.4.5.6.7.8"),
    (7, "9" * 30000 + " " + "a" * 30000 + "1 " * 9000), (8, "x@" + "a." * 9000 + "a"),
    *((100 + i, f"set token = \"{i:08x}abcdef0123456789{i:08x}\" then go") for i in range(40)),
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_spans(spark):
    documents = spark.createDataFrame(PERSONAL, "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in find_personal_data(documents).collect()}
    for doc_id, text in PERSONAL:
        if doc_id == 7:  # the plain patterns take minutes here
            assert found[7] == []
            continue
        expected = sorted((m.start(), i, m.end()) for i, k in enumerate(PATTERNS) for m in re.finditer(PLAIN[k], text or "") if passes(k, m.group()))
        assert [s for s in found[doc_id] if s[1] < len(PATTERNS)] == expected
    assert all("secret" in [KINDS[k] for _, k, _ in found[100 + i]] for i in range(40))
    texts = {r.doc_id: r.text for r in redact(documents).collect()}
    assert texts[1] == "Ask <email> or x@y, now." and texts[2] == "call <phone> or +12 3" and texts[5] is None
    assert texts[103] == 'set token = "<secret>" then go' and texts[7] == PERSONAL[6][1]


def test_values_assigned_to_credential_words_are_found(spark):
    # Made up: these passwords open nothing.
    short = {
        1: ('password = "Summer2024" is set', "Summer2024"), 2: ("PWD=dragon; next", "dragon"), 3: ("{'secret': 'correct horse battery'}", "correct horse battery"),
        4: ("the password: Ab!9x. Then", "Ab!9x"), 5: ("a password is needed = always", None), 6: ('password = "" and then', None),
    }
    rows = [(i, text) for i, (text, _) in short.items()] + PERSONAL[8:] + [(500 + i, f"see /pages/some-long-title-{i} there") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if KINDS[s.kind] == "secret"] for r in find_personal_data(documents).collect()}
    texts = {r.doc_id: r.text for r in redact(documents).collect()}
    for i, (text, value) in short.items():
        assert [text[a:b] for a, b in found[i]] == ([value] if value else [])
        assert texts[i] == (text.replace(value, "<secret>") if value else text)
    assert not any(found[500 + i] for i in range(60)) and all(len(found[100 + i]) == 1 for i in range(40))


def test_digest_columns_list_all_spans(spark, tmp_path):
    rows = [(1, "a@b.cd 1.2.3.4"), (2, None), (3, "+1 212 555 0123 a@b.cd")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    spans = {1: "email:0:6,ip:7:14", 2: "", 3: "phone:0:15,email:16:22"}
    assert {i: r.spans for i, r in found.items()} == spans
    assert {i: r.base_sha256 for i, r in found.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in spans.items()}
    assert [found[3].n_email, found[3].n_ip, found[3].n_card, found[3].n_phone] == [1, 0, 0, 1]


def test_personal_data_in_odd_documents(odd_documents, no_documents):
    assert find_personal_data(odd_documents).count() == len(ODD)
    assert redact(odd_documents).columns == odd_documents.columns
    assert find_personal_data(no_documents).count() == 0 and redact(no_documents).count() == 0


def test_segmentations_follow_their_probabilities():
    vocabulary = Vocabulary(PIECES)
    lattice = Lattice(vocabulary, ["▁the"])
    exact = {}

    def walk(state, path, p):
        if state < 0:
            exact[path] = p
            return
        chances = np.diff(lattice.upto[state], prepend=0)
        for depth in np.flatnonzero(chances > 0):
            edge = int(state * lattice.longest + depth)
            walk(int(lattice.after(np.array([edge]))[0]), (*path, edge), p * chances[depth])

    walk(0, (), 1.0)
    drawn, runs = Counter(), 3000
    for seed in range(runs):
        draws = [lattice.walk(np.array([0]), np.array([seed], np.uint64), np.array([0]), turn) for turn in range(2)]
        drawn[tuple(tuple(r.edges.tolist()) for r in best_segmentations(lattice, draws, seed, 2)[0])] += 1
    a, b = sorted(exact, key=exact.get, reverse=True)[:2]
    assert abs(sum(exact.values()) - 1) < 1e-9
    for first, second in ((a, b), (b, a)):
        assert abs(drawn[first, second] / runs - exact[first] * exact[second] / (1 - exact[first])) < 0.03


def test_segmentations_are_distinct_and_spell_the_text(odd_documents, no_documents, monkeypatch):
    rows = sample_segmentations(odd_documents, PIECES, samples=3)
    ids = defaultdict(set)
    for r in rows.collect():
        ids[r.doc_id, r.sample].add(tuple(r.ids))
    assert all(len({next(iter(ids[i, n])) for n in range(3)}) == 3 for i in (1, 5, 6, 7, 9))
    assert ids[2, 0] == {()} and (2, 1) not in ids
    model = sampling.sentencepiece.SentencePieceProcessor(model_file=PIECES)
    plain = {i: model.decode(model.encode(t or "")) for i, t in ODD}
    assert all(r.text == plain[r.doc_id] for r in decode_segmentations(rows, PIECES).collect())
    assert sample_segmentations(no_documents, PIECES).count() == 0


def test_every_document_gets_three_segmentations(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(PIECES))
    spark.createDataFrame([(1, "A plain text of a few words."), (2, "another text")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sampling.document_segmentations(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.sample) for r in rows) == Counter((i, n) for i in (1, 2) for n in range(3))
    digests = {1: hashlib.sha256(b"A plain text of a few words.").hexdigest(), 2: hashlib.sha256(b"another text").hexdigest()}
    assert all(r.text_sha256 == digests[r.doc_id] for r in rows)


def test_a_full_lattice_takes_little_memory():
    # Made up: every word is new, so that all characters need a place of their own.
    units = [f"▁{i:07d}" for i in range(sampling.CHARACTERS // 8)]
    vocabulary = Vocabulary(PIECES)
    tracemalloc.start()
    Lattice(vocabulary, units)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_a_search_looks_at_the_start_of_a_long_text_only():
    # Made up: the same words over and over.
    lattice = Lattice(Vocabulary(PIECES), ["▁plain", "▁words"])
    states = np.array([lattice.state[u] for u in ("▁plain", "▁words")] * 5000)
    draws = [lattice.walk(states, np.full(len(states), 7, np.uint64), np.arange(len(states)), turn) for turn in range(3)]
    found, _ = best_segmentations(lattice, draws, 7, 3)
    assert len({tuple(r.edges.tolist()) for r in found}) == 3
    assert all(len(r.maxima) < len(r.edges) / 5 for r in found)


def test_decoded_texts_are_handed_on_in_small_parts():
    class Rows:
        columns, schema = ["ids"], StructType([StructField("ids", ArrayType(IntegerType()))])

        def mapInArrow(self, decoded, schema):
            ids = sampling.sentencepiece.SentencePieceProcessor(model_file=PIECES).encode("a plain text")
            return list(decoded([pa.RecordBatch.from_pydict({"ids": pa.array([ids] * 1000, pa.list_(pa.int32()))})]))

    parts = decode_segmentations(Rows(), PIECES)
    assert max(part.num_rows for part in parts) <= 256
    assert [t for part in parts for t in part.column(1).to_pylist()] == ["a plain text"] * 1000
