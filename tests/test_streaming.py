"""Streaming jobs end where the batch jobs do, across batches and restarts.

Feeds are made up for the tests and written as several Parquet files; each
stream is run over the first files, stopped, and restarted after the rest
arrive.
"""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import spark_rows
from fixtures import AS_OF, frames
from gapwatch import schemas
from gapwatch.operators.holdings import held_episodes
from gapwatch.plans.audit import audit
from gapwatch.sources.library import Library
from gapwatch.streaming.audit_stream import stream_audit
from gapwatch.streaming.change_volume import stream_change_volume

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 7, 1, tzinfo=UTC)


def made_up_changes(seed=7, n=120):
    """Changes to episodes 1..30, some late, some delivered twice, some tied."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ep = rnd.randint(1, 30)
        changed = T0 + dt.timedelta(hours=rnd.randint(0, 200), seconds=i)
        late = dt.timedelta(days=rnd.choice([0, 0, 0, 3]))
        op = rnd.choice(["upsert", "upsert", "delete"])
        vals = (None, None, None, None) if op == "delete" else (
            rnd.randint(1, 3), rnd.randint(1, 12), f"name {i}", rnd.choice(["2020-01-01", "2030-01-01", None]))
        rows.append((ep, 5000 + ep % 3, "en", *vals, op, changed, changed + dt.timedelta(minutes=5) + late))
    # the same change time twice: the later arrival wins
    rows.append((4, 5001, "en", 2, 2, "first", None, "upsert", T0 + dt.timedelta(days=20), T0 + dt.timedelta(days=20)))
    rows.append((4, 5001, "en", 2, 3, "second", None, "upsert", T0 + dt.timedelta(days=20),
                 T0 + dt.timedelta(days=20, minutes=1)))
    rows += rows[10:20]  # redelivered whole
    rows.sort(key=lambda r: r[-1])  # arrival order
    return rows


def snapshot_rows():
    return [(ep, 5000 + ep % 3, "en", 1, ep, ep, f"old {ep}", "2019-05-05", T0 - dt.timedelta(days=30))
            for ep in range(1, 25)]


def write_chunks(rows, schema, folder, chunks):
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([
        pa.field(f.name, {"LongType": pa.int64(), "IntegerType": pa.int32(), "StringType": pa.string(),
                          "TimestampType": pa.timestamp("us", tz="UTC")}[type(f.dataType).__name__])
        for f in schema.fields
    ])
    size = -(-len(rows) // chunks)
    for k in range(chunks):
        part = rows[k * size:(k + 1) * size]
        cols = list(zip(*part)) if part else [[] for _ in schema.fields]
        table = pa.Table.from_arrays([pa.array(list(c), type=t.type) for c, t in zip(cols, arrow_schema)],
                                     schema=arrow_schema)
        pq.write_table(table, os.path.join(folder, f"{k:03d}.parquet"))


def test_stream_audit_equals_batch_audit(spark, tmp_path):
    lib, cat = frames(spark)
    rows = sorted(lib.episodeview.collect(), key=lambda r: r.idEpisode)
    random.Random(3).shuffle(rows)  # late arrivals
    schema = schemas.EPISODEVIEW
    feed = str(tmp_path / "episodes")
    write_chunks([tuple(r) for r in rows[:15]], schema, feed, 2)
    root = str(tmp_path / "audit_state")
    mid, _ = stream_audit(spark, lib.tvshow, lib.seasons, feed, cat, root, as_of=AS_OF, files_per_batch=1)
    assert mid.count() >= 0
    write_chunks([tuple(r) for r in rows[15:]], schema, str(tmp_path / "more"), 3)
    for name in sorted(os.listdir(tmp_path / "more")):
        os.replace(tmp_path / "more" / name, os.path.join(feed, "9" + name))
    result, rejects = stream_audit(spark, lib.tvshow, lib.seasons, feed, cat, root, as_of=AS_OF, files_per_batch=1)
    batch = audit(held_episodes(lib), cat, as_of=AS_OF)
    assert spark_rows(result) == spark_rows(batch.result)
    assert rejects.count() == 0


def test_stream_change_volume(spark, tmp_path):
    changes = made_up_changes(seed=5)
    feed = str(tmp_path / "vol")
    write_chunks(changes[:50], schemas.CATALOG_CHANGES, feed, 2)
    root = str(tmp_path / "vol_state")
    stream_change_volume(spark, feed, root, files_per_batch=1)
    write_chunks(changes[50:], schemas.CATALOG_CHANGES, str(tmp_path / "vol_more"), 2)
    for name in sorted(os.listdir(tmp_path / "vol_more")):
        os.replace(tmp_path / "vol_more" / name, os.path.join(feed, "9" + name))
    got = stream_change_volume(spark, feed, root, files_per_batch=1)
    df = spark.createDataFrame(changes, schemas.CATALOG_CHANGES).dropDuplicates()
    want = df.groupBy(F.to_date("changed_at").alias("change_date"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("episode_id").alias("episodes"))
    assert spark_rows(got) == spark_rows(want)


def test_stream_audit_follows_date_catalog_and_library(spark, tmp_path):
    lib, cat = frames(spark)
    feed, root = str(tmp_path / "episodes"), str(tmp_path / "state")
    write_chunks([tuple(r) for r in lib.episodeview.collect()], schemas.EPISODEVIEW, feed, 1)
    renamed = lib.tvshow.withColumn("c00", F.concat("c00", F.lit(" (new)")))
    for tvshow, catalog, as_of in [
        (lib.tvshow, cat, AS_OF), (lib.tvshow, cat, dt.date(2001, 1, 1)),
        (lib.tvshow, cat.where("episode_number < 3"), AS_OF), (renamed, cat, AS_OF),
    ]:
        result, rejects = stream_audit(spark, tvshow, lib.seasons, feed, catalog, root, as_of=as_of)
        batch = audit(held_episodes(Library(tvshow, lib.seasons, lib.episodeview)), catalog, as_of=as_of)
        assert spark_rows(result) == spark_rows(batch.result)
        assert spark_rows(rejects) == spark_rows(batch.rejects)
    assert sorted(n for n in os.listdir(root) if n.startswith("state-")) == ["state-0", "state-1"]


def batches(root):
    """How many batches a stream has finished."""
    return sum(n.isdigit() for n in os.listdir(os.path.join(root, "state-0", "progress", "commits")))


def test_audit_takes_all_waiting_files_in_one_batch(spark, tmp_path):
    lib, cat = frames(spark)
    feed, root = str(tmp_path / "episodes"), str(tmp_path / "state")
    write_chunks([tuple(r) for r in lib.episodeview.collect()], schemas.EPISODEVIEW, feed, 4)
    result, _ = stream_audit(spark, lib.tvshow, lib.seasons, feed, cat, root, as_of=AS_OF)
    assert spark_rows(result) == spark_rows(audit(held_episodes(lib), cat, as_of=AS_OF).result)
    assert batches(root) == 1


def test_change_volume_writes_one_file_a_day(spark, tmp_path):
    feed, root = str(tmp_path / "feed"), str(tmp_path / "state")
    changes = made_up_changes()
    write_chunks(changes, schemas.CATALOG_CHANGES, feed, 4)
    volume = stream_change_volume(spark, feed, root)
    assert volume.agg(F.sum("changes")).first()[0] == len(set(changes))
    assert batches(root) == 1
    files = [f for _, _, names in os.walk(os.path.join(root, "state-0", "distinct_changes")) for f in names if f.endswith(".parquet")]
    assert len(files) == len({r[8].date() for r in changes})
