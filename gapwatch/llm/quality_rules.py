"""Quality rules for documents: a decision list learned from labelled documents.

Sequential covering learns one rule at a time.  A rule is a conjunction of
thresholds that is grown, condition by condition, on two thirds of the labelled
documents by information gain, and pruned on the rest; the documents it covers
leave the table and the next rule is learned from what remains.  The result is
an ordered list of Spark conditions that people can read.

The learner sees counts, not documents: the labelled documents fall into cells
by which thresholds they exceed, at most ``(THRESHOLDS + 1) ** len(MEASURES)``
of them.  At most ``SAMPLE`` labelled documents, chosen by a hash of their id,
are measured for it.  Every document is measured whole and judged with built-in
functions only.

NULL texts have no words.  A document with under 50 words, or with more than
half of its words in repeated three-word runs, fails whatever the rules say.
"""

from __future__ import annotations

from collections import defaultdict
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents
from gapwatch.session import checkpoint_dir

SEPARATORS = r"[\x20\x09-\x0D]+"
SAMPLE = 20_000
THRESHOLDS = 7
# What the rules may ask about, as shares of a document's words, lines or characters.
MEASURES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "capital_runs": "n_capital_runs / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}
Rule = tuple[tuple[str, str, float], ...]


def measured(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` as ``document`` with the counts that the rules use."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    rows = documents.select(F.struct("*").alias("document"))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    rows = rows.select(
        "document",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SEPARATORS)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "").alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}{3}")).cast("bigint").alias("n_capital_runs"),
    )
    # Hashes of all three-word windows.
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.select(
        "document", F.size("words").cast("bigint").alias("n_words"), F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols", "n_capital_runs", F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.size("words") >= 3, windows).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    # Only where windows repeat: sort them with their place in the low bits, and keep the places of equal neighbours.
    place_bits = F.length(F.bin(F.size("windows").cast("bigint"))).cast("int")
    placed = F.transform("windows", lambda h, i: F.call_function("shiftleft", F.call_function("shiftright", h, F.col("place_bits")), F.col("place_bits")).bitwiseOR(i.cast("bigint")))
    rows = rows.withColumn("place_bits", place_bits).withColumn(
        "placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed)).otherwise(F.array().cast("array<bigint>")))

    def same(a: Column, b: Column) -> Column:
        return F.call_function("shiftright", a.bitwiseXOR(b), F.col("place_bits")) == 0

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place_bits")) - 1)

    twice = F.filter("placed", lambda x, i: F.coalesce((i > 0) & same(x, F.get("placed", i - 1)), F.lit(False)) | F.coalesce(same(x, F.get("placed", i + 1)), F.lit(False)))
    rows = rows.withColumn("places", F.sort_array(F.transform(twice, place)))
    # Each window adds the words that the window before it has not covered.
    added = F.transform("places", lambda p, i: F.when(i == 0, F.lit(3)).otherwise(F.least(F.lit(3), p - F.get("places", i - 1))).cast("bigint"))
    return rows.withColumn("n_repeat_words", F.aggregate(added, F.lit(0).cast("bigint"), lambda a, b: a + b)).drop("windows", "place_bits", "placed", "places")


def labelled_cells(documents: DataFrame, labels: DataFrame) -> tuple[dict[str, list[float]], list[tuple[dict[str, int], bool, int, int]]]:
    """Thresholds of each measure, and per cell: thresholds exceeded, whether for pruning, good and bad documents."""
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    # At most SAMPLE narrow rows are broadcast.
    rows = measured(documents.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")).select(F.col("document.doc_id").alias("doc_id"), *[F.expr(m).alias(k) for k, m in MEASURES.items()])
    rows = rows.join(F.broadcast(chosen), "doc_id").checkpoint()
    steps = [(i + 1) / (THRESHOLDS + 1) for i in range(THRESHOLDS - 2)] + [0.9, 0.97]
    cuts = {k: sorted(set(v or [])) for k, v in rows.agg(*[F.percentile_approx(k, steps, 1000).alias(k) for k in MEASURES]).first().asDict().items()}
    above = [sum((F.when(F.col(k) > c, 1).otherwise(0) for c in v), F.lit(0)).alias(k) for k, v in cuts.items()]
    prune = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("prune")
    cells = rows.select(*above, prune, "quality").groupBy(*MEASURES, "prune").agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")).collect()
    return cuts, [({k: r[k] for k in MEASURES}, r.prune, r.good, r.bad) for r in cells]


def learn_rules(cuts: dict[str, list[float]], cells: list, precision: float = 0.98, least: int = 10) -> list[Rule]:
    """An ordered list of conjunctions that cover bad documents; what none covers is good."""

    def holds(cell: dict[str, int], condition: tuple[str, str, int]) -> bool:
        measure, sign, i = condition
        return (cell[measure] > i) == (sign == ">")

    def tally(rows: list, rule: list) -> tuple[int, int]:
        covered = [(g, b) for cell, _, g, b in rows if all(holds(cell, c) for c in rule)]
        return sum(g for g, _ in covered), sum(b for _, b in covered)

    def share(good: int, bad: int) -> float:
        return bad / (good + bad) if good + bad else 0.0

    conditions = [(k, sign, i) for k, v in cuts.items() for i in range(len(v)) for sign in (">", "<=")]
    rules, left = [], cells
    # First conditions of candidates that were not precise enough: the next candidate starts elsewhere.
    failed: set[tuple[str, str, int]] = set()
    while True:
        grow, prune = [r for r in left if not r[1]], [r for r in left if r[1]]
        rule, inside = [], grow
        good, bad = tally(grow, [])
        while bad and good:
            counts = defaultdict(lambda: [0, 0])
            for cell, _, g, b in inside:
                for c in conditions:
                    if holds(cell, c) and (rule or c not in failed):
                        counts[c][0] += g
                        counts[c][1] += b
            gain, best = max(((b * (log2(share(g, b)) - log2(share(good, bad))), c) for c, (g, b) in counts.items() if b), default=(0, None))
            if gain <= 1e-9:
                break
            start = rule[0] if rule else best
            rule.append(best)
            inside = [r for r in inside if holds(r[0], best)]
            good, bad = counts[best]
        while len(rule) > 1:
            scores = [share(*tally(prune, rule[:i] + rule[i + 1 :])) for i in range(len(rule))]
            if max(scores) < share(*tally(prune, rule)):
                break
            del rule[scores.index(max(scores))]
        good, bad = tally(left, rule)
        if not rule:
            return rules
        if bad < least or share(good, bad) < precision:
            failed.add(start)
            continue
        failed.clear()
        rules.append(tuple((k, sign, cuts[k][i]) for k, sign, i in rule))
        left = [r for r in left if not all(holds(r[0], c) for c in rule)]


def rejected_by(rules: list[Rule]) -> Column:
    """The number of the first rule that a document meets, or NULL."""
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        met = F.lit(True)
        for measure, sign, limit in rule:
            value = F.expr(MEASURES[measure])
            met = met & (value > limit if sign == ">" else value <= limit)
        verdict = F.when(met, i).otherwise(verdict)
    return verdict


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` as ``document`` with their counts, ``base_failed``, ``rule`` and ``kept``."""
    checkpoint_dir(documents.sparkSession)
    rules = learn_rules(*labelled_cells(documents, labels))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured(documents).withColumns({"base_failed": failed, "rule": rejected_by(rules)}).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, all columns as they were.

    Rows are dropped by unfolding a list of none or one: a filter would be
    pushed below the counts and repeat their expressions many times over.
    """
    return judge_documents(documents, labels).select(F.inline(F.when(F.col("kept"), F.array("document"))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge_documents(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
