"""The completeness audit as one Spark plan.

Library side: held rows are reduced to two compact aggregates --

* groups: per (title, season text) the held row count and the smallest
  series id text (:func:`gapwatch.operators.holdings.group_aggregates`);
* pairs: per (series id text, season text, parsed episode number) the held
  copies, with unreadable numbers under a NULL number
  (:func:`gapwatch.operators.holdings.pair_numbers`).

Catalog side: aired counts per (series, season) in the audit language.

Every output -- season status, rejects, totals, the missing episode numbers --
is derived from those three tables, so the batch audit and the streaming audit
(which keeps the two library aggregates up to date incrementally) share this
module.  Missing numbers are computed by exploding 1..aired for incomplete
groups and left-joining the held numbers on (series, season, number): no
group's found numbers are ever collected into one list, and the expansion is
bounded by the catalog's own season sizes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.formatting import expected_numbers
from gapwatch.functions.parsing import parse_int, parse_long
from gapwatch.operators.catalog import aired_counts, aired_counts_at
from gapwatch.operators.holdings import (
    found_episodes,
    groups_from_aggregate,
    held_aggregate,
    pairs_from_aggregate,
)
from gapwatch.session import checkpoint_dir


class AuditRejected(RuntimeError):
    """Raised when library values stop an audit run before anything is written."""


def _today() -> dt.date:
    return dt.date.today()


@dataclass
class AuditResult:
    """Lazily planned outputs of one audit run.

    ``status`` has one row per library group (per group and language when
    the audit runs over every language) with its parsed numbers, catalog
    match, incompleteness, unreadable-number count and first reject reason.
    """

    status: DataFrame
    pairs: DataFrame
    by_language: bool = False
    #: Held copies per (title, season text, series id text, parsed number), where the audit made them.
    numbers: DataFrame | None = None

    # -- group level ---------------------------------------------------
    @property
    def _lang(self) -> list[str]:
        return ["language"] if self.by_language else []

    @cached_property
    def season_status(self) -> DataFrame:
        return self.status.where(F.col("checked") & F.col("catalog_rows").isNotNull()).select(
            *self._lang, "title", "season", "series_id", "season_no", "local_episodes",
            "aired_episodes", "incomplete",
        )

    @cached_property
    def join_catalog(self) -> DataFrame:
        return self.status.where(F.col("checked") & F.col("series_no").isNotNull()).select(
            *self._lang, "title", "season", "series_no", "season_no", "local_episodes", "aired_episodes",
        )

    @cached_property
    def filter_incomplete(self) -> DataFrame:
        return self.season_status.where("incomplete").drop("incomplete")

    @cached_property
    def rejects(self) -> DataFrame:
        return self.status.where(F.col("reason").isNotNull()).select(*self._lang, "title", "season", "reason")

    @cached_property
    def totals(self) -> DataFrame:
        s = self.status
        return s.agg(
            F.count(F.lit(1)).alias("groups"),
            F.count_if("checked").alias("checked"),
            F.count_if(F.col("incomplete") & F.col("reason").isNull()).alias("incomplete"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )

    @cached_property
    def expected(self) -> DataFrame:
        return self.season_status.select(
            *self._lang, "title", "season", expected_numbers("aired_episodes").alias("expected"),
        )

    # -- found numbers -------------------------------------------------
    @cached_property
    def found(self) -> DataFrame:
        return found_episodes(self.pairs)

    @cached_property
    def join_found(self) -> DataFrame:
        inc = self.status.where(F.col("checked") & F.col("catalog_rows").isNotNull() & F.col("incomplete"))
        # Only the numbers of incomplete seasons are gathered into lists.
        wanted = self.pairs.join(inc.select("series_id", "season").distinct(), ["series_id", "season"], "left_semi")
        f = found_episodes(wanted).select(
            F.col("series_id").alias("_f_series"), F.col("season").alias("_f_season"), F.col("episodes"),
        )
        return inc.join(
            f, (F.col("series_id") == F.col("_f_series")) & (F.col("season") == F.col("_f_season")), "left",
        ).select(
            *self._lang, "title", "season", "series_id", "local_episodes", "aired_episodes",
            F.coalesce("episodes", F.array().cast("array<int>")).alias("found"),
            "bad_numbers",
        )

    # -- missing numbers -----------------------------------------------
    @cached_property
    def _checked_expansion(self) -> DataFrame:
        """1..aired per audited group, each number flagged when some title holds it."""
        audited = self.status.where(F.col("incomplete") & F.col("reason").isNull())
        expanded = audited.select(
            *self._lang, "title", "season", "series_id", "local_episodes", "aired_episodes",
            F.explode(F.sequence(F.lit(1), F.col("aired_episodes").cast("int"))).alias("episode_no"),
        )
        held = self.pairs.where(F.col("episode_no").isNotNull()).select(
            F.col("series_id").alias("_h_series"), F.col("season").alias("_h_season"),
            F.col("episode_no").alias("_h_no"),
        )
        return expanded.join(
            held,
            (F.col("series_id") == F.col("_h_series")) & (F.col("season") == F.col("_h_season"))
            & (F.col("episode_no") == F.col("_h_no")),
            "left",
        ).select(
            *self._lang, "title", "season", "local_episodes", "aired_episodes", "episode_no",
            F.col("_h_no").isNotNull().alias("held"),
        )

    @cached_property
    def missing_exploded(self) -> DataFrame:
        return self._checked_expansion.where(~F.col("held")).select(*self._lang, "title", "season", "episode_no")

    @cached_property
    def result(self) -> DataFrame:
        """The audit: one row per incomplete, non-rejected group with its missing numbers."""
        return self._checked_expansion.groupBy(
            *self._lang, "title", "season", "local_episodes", "aired_episodes",
        ).agg(
            F.sort_array(F.collect_list(F.when(~F.col("held"), F.col("episode_no")))).alias("missing"),
        )

    def ensure_no_rejects(self) -> None:
        """Fail the run, before any output is written, when some group is rejected."""
        sample = self.rejects.limit(10).collect()
        if sample:
            listed = "; ".join(f"{r['title']!r} season {r['season']!r}: {r['reason']}" for r in sample)
            raise AuditRejected(f"audit stopped by rejected library groups, e.g. {listed}")


def with_aired_counts(groups: DataFrame, aired: DataFrame, *, specials: bool = False,
                      by_language: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach parsed numbers, catalog counts and completeness to every group, all its columns kept.

    ``groups``: title, season, local_episodes, series_id and any others.
    ``aired``: output of :func:`gapwatch.operators.catalog.aired_counts`.  A group
    is checked when its season text parses to a non-zero number (to zero for the
    specials audit).  The join uses a computed key that is NULL for groups that
    must not match, so it stays a plain equi-join.
    """
    season_no = parse_int("season")
    g = groups.select("*", season_no.alias("season_no"), parse_long("series_id").alias("series_no"))
    checked = (F.col("season_no") == 0) if specials else (F.col("season_no") != 0)
    g = g.withColumn("checked", F.coalesce(checked, F.lit(False)))

    lang = ["language"] if by_language else []
    a = aired.select(
        *lang, F.col("series_id").alias("_a_series"), F.col("season").alias("_a_season"),
        "catalog_rows", "aired_episodes", *carry,
    )
    s = g.withColumn("_k_series", F.when(F.col("checked"), F.col("series_no"))).join(
        a, (F.col("_k_series") == F.col("_a_series")) & (F.col("season_no") == F.col("_a_season")), "left",
    )
    return s.withColumn("incomplete", F.coalesce(F.col("local_episodes") < F.col("aired_episodes"), F.lit(False)))


def audited_seasons(groups: DataFrame, aired: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The groups that an audit checks against a catalog season, complete or not.

    These are the rows of ``AuditResult.season_status`` for callers that need no
    episode numbers, with whatever else ``groups`` holds and the columns ``carry`` of ``aired``.
    """
    return with_aired_counts(groups, aired, carry=carry).where(F.col("checked") & F.col("catalog_rows").isNotNull())


def group_status(groups: DataFrame, pairs: DataFrame, aired: DataFrame, *, specials: bool = False,
                 by_language: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach catalog counts, unreadable-number counts and reject reasons to every group.

    See :func:`with_aired_counts` for the arguments.
    """
    lang = ["language"] if by_language else []
    s = with_aired_counts(groups, aired, specials=specials, by_language=by_language, carry=carry)
    bad = pairs.where(F.col("episode_no").isNull()).select(
        F.col("series_id").alias("_b_series"), F.col("season").alias("_b_season"), F.col("copies").alias("_bad"),
    )
    s = s.withColumn("_k_bad", F.when(F.col("incomplete"), F.col("series_id"))).join(
        bad, (F.col("_k_bad") == F.col("_b_series")) & (F.col("season") == F.col("_b_season")), "left",
    ).withColumn("bad_numbers", F.coalesce(F.col("_bad"), F.lit(0)).cast("bigint"))

    reason = (
        F.when(F.col("season_no").isNull(), F.lit("season"))
        .when(F.col("checked") & F.col("series_no").isNull(), F.lit("series_id"))
        .when(F.col("checked") & F.col("catalog_rows").isNull(), F.lit("catalog"))
        .when(F.col("incomplete") & (F.col("bad_numbers") > 0), F.lit("episode"))
    )
    if specials:
        # The specials audit only looks at season 0; other groups are not its business.
        s = s.where(F.col("checked"))
    return s.select(
        *lang, "title", "season", "series_id", "season_no", "series_no", "checked", "local_episodes",
        "catalog_rows", "aired_episodes", "incomplete", "bad_numbers", reason.alias("reason"), *carry,
    )


def audit_from_aggregates(groups: DataFrame, pairs: DataFrame, catalog: DataFrame, *, as_of=None,
                          language: str | None = "en", specials: bool = False) -> AuditResult:
    """Plan the audit from the two library aggregates and the catalog snapshot.

    ``language=None`` audits against every catalog language at once; rows then
    carry a ``language`` column and rejects are decided per language.
    """
    as_of = as_of or _today()
    aired = aired_counts(catalog, as_of, language)
    by_language = language is None
    status = group_status(groups, pairs, aired, specials=specials, by_language=by_language)
    if by_language:
        # Per language, a group without that language's catalog season is a
        # 'catalog' reject there; it simply produces no row for that language.
        status = status.where(F.col("language").isNotNull() | F.col("reason").isNotNull())
    return AuditResult(status=status, pairs=pairs, by_language=by_language)


def held_numbers(held: DataFrame) -> DataFrame:
    """Held copies per (title, season, series id, number), from one scan of the library.

    All that an audit asks of the library rolls up these counts, a fraction of
    the held rows.  They are checkpointed to the shared folder: the library is
    scanned and joined once and nothing stays cached.  Sessions with
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` remove the files when
    the result is no longer used; others must clear the folder themselves.
    """
    checkpoint_dir(held.sparkSession)
    return held_aggregate(held).checkpoint()


def audit(held: DataFrame, catalog: DataFrame, *, as_of=None, language: str | None = "en",
          specials: bool = False) -> AuditResult:
    """Plan the completeness audit of held episode rows against a catalog snapshot.

    ``held`` has title, series_id, season and episode texts (see
    :func:`gapwatch.operators.holdings.held_episodes`); ``catalog`` has
    series_id, language, season and first_aired.  Any table of numbered items
    can be audited by renaming its columns to these.
    """
    numbers = held_numbers(held)
    run = audit_from_aggregates(groups_from_aggregate(numbers), pairs_from_aggregate(numbers), catalog,
                                as_of=as_of, language=language, specials=specials)
    return replace(run, numbers=numbers)


def audits_at(held: DataFrame, catalog: DataFrame, dates: list, language: str = "en") -> list[AuditResult]:
    """The audits of the same holdings at several dates; library and catalog are read once for all of them."""
    numbers = held_numbers(held)
    groups, pairs = groups_from_aggregate(numbers), pairs_from_aggregate(numbers)
    aired = aired_counts_at(catalog, dates, language).checkpoint()
    return [
        AuditResult(status=group_status(groups, pairs, aired.withColumn("aired_episodes", F.col("aired")[i])), pairs=pairs, numbers=numbers)
        for i in range(len(dates))
    ]
