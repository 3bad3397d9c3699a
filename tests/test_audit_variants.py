"""Values of the audit's variants against plain Python, with ties and NULL titles."""

from collections import defaultdict

from compare import spark_rows
from fixtures import AS_OF, frames
from gapwatch import jobs
from gapwatch.operators.holdings import held_episodes
from gapwatch.plans.audit import audit
from gapwatch.plans.timeline import top_incomplete


def test_top_incomplete_ranks_ties_by_title_and_null_last(spark):
    rows = [("b", [1, 2]), ("a", [4]), ("a", [7]), (None, [1]), (None, [2]), ("c", [1, 2, 3]), ("d", [9])]
    got = top_incomplete(spark.createDataFrame(rows, "title STRING, missing ARRAY<INT>"), 4).collect()
    assert sorted(map(tuple, got)) == [(1, "c", 3, 1), (2, "a", 2, 2), (3, "b", 2, 1), (4, None, 2, 2)]


def test_audit_over_all_languages_equals_one_audit_each(spark):
    library, catalog = frames(spark)
    held = held_episodes(library)
    together = audit(held, catalog, as_of=AS_OF, language=None).result
    languages = [r.language for r in catalog.select("language").distinct().collect()]
    for language in languages:
        alone = audit(held, catalog, as_of=AS_OF, language=language).result
        own = together.where(together.language == language).select(alone.columns)
        assert spark_rows(own) == spark_rows(alone)


def test_found_and_missing_numbers_are_in_numeric_order(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found, series = defaultdict(list), defaultdict(set)
    for r in jobs.parse_numbers(spark, tables).collect():
        found[r.series_id, r.season].append(r.episode_no)
        series[r.title, r.season].add(r.series_id)
    aired = {(r.title, r.season): r.aired_episodes for r in jobs.completeness_audit(spark, tables).collect()}
    got = jobs.sort_episode_numbers(spark, tables).collect()
    assert len(got) == len(aired) > 0
    for r in got:
        own = sorted(found[min(s for s in series[r.title, r.season] if s is not None), r.season])
        assert r.found == own
        assert r.missing == [n for n in range(1, aired[r.title, r.season] + 1) if n not in own]
