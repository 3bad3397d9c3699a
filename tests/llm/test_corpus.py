"""The corpus pipeline from start to end, and splitters against a plain sort."""

import os
import random

import pytest

import corpus_pipeline
from gapwatch.llm.sharding import find_splitters


def test_stages_keep_the_columns_and_drop_only_what_they_should(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.environ["TOKENIZER_DIR"])
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= ids and len(left) > len(ids) / 2
        ids = left
    packed = corpus_pipeline.run(spark, tables).select("doc_id", "sequence_id", "offset", "length").collect()
    assert {r.doc_id for r in packed} == ids
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0 and sum(parts[-1]) <= 1024


@pytest.mark.parametrize("tolerance", [0, 500])
def test_splitters_equal_a_plain_sort(spark, tolerance):
    chance = random.Random(tolerance)
    rows = [(chance.choice([chance.getrandbits(63), chance.getrandbits(20), 5 << 40]), chance.randint(1, 900)) for _ in range(400)]
    targets = [sum(n for _, n in rows) * i / 8 for i in range(1, 8)]
    found = find_splitters(spark.createDataFrame(rows, "key long, size long"), targets, tolerance)
    edges = [0]
    for key in sorted({k for k, _ in rows}):
        edges.append(edges[-1] + sum(n for k, n in rows if k == key))
    for boundary, target in zip(found, targets):
        error = abs(sum(n for k, n in rows if k < boundary) - target)
        assert error <= max(tolerance, min(abs(e - target) for e in edges))
