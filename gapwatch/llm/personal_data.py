"""Personal data in documents: fixed patterns, and credentials found by weak supervision.

Emails, IP addresses, payment cards and phone numbers follow fixed patterns with
checks.  Credentials have no fixed form, so labelers vote on every candidate, which
is a long run of mixed letters and digits, or any value assigned to a word of a
gazetteer such as ``password``: known formats, words of the gazetteer before
it, the signs around it, and how it mixes letters and digits.  None is certain.
Expectation-maximisation estimates from all votes together how reliable each
labeler is, and with that how likely each kind of candidate is a credential.
These likelihoods train the final classifier, which also sees the candidate's
length, alphabet and surroundings.

Only counts of votes and features reach the driver, at most one row for each
combination.  Texts are read by built-in functions alone.  Patterns never go
back over what they have read, so long runs of digits or letters cost no more
than other text.  A NULL text is an empty one.  Places are code points, ends
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.common import read_documents, staged
from gapwatch.session import checkpoint_dir

# A match may begin where a run begins or where the last match ended; later starts in a run cannot do better.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{12}", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "secret"]
CONTEXT = 24
GAZETTEER = r"\b(?i:token|password|passwd|pwd|secret|api_?key|access_?key|private_?key|auth|bearer|credential)(?i:s?)\b"
# The cheap look back comes first.  A quoted value ends at its quote, another at white space or a separator.
ASSIGNED = (
    r"(?<=[\s=:\"'])(?<=[=:]\s{0,3}[\"']?)(?<=" + GAZETTEER + r"[\"']?\s{0,3}[=:]{1,2}\s{0,3}[\"']?)"
    r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|[^\s\"',;&<>=:][^\s\"',;&<>]*(?<![.:)\]}]))")
RUN = r"(?<![A-Za-z0-9_/+-])(?=[0-9_/+-]*+[A-Za-z])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+"
CANDIDATE = f"{ASSIGNED}|{RUN}"
CANDIDATE_HINT = r"[0-9][A-Za-z0-9_/+-]{7}|[A-Za-z0-9_/+-]{7}[0-9]|[=:](?<=" + GAZETTEER + r"[\"']?\s{0,3}[=:])"
LABELERS = ["format", "gazetteer", "signs", "mixture"]
FEATURES = ["length", "alphabet", "before"]
BLOCK = 64


def length_before(lengths: Column) -> Column:
    """The total of all lengths before each, summed within blocks and over blocks."""

    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0), lambda a, b: a + b)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")), lambda b: F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK)))
    sums = F.transform(blocks, total)
    begun = F.transform(blocks, lambda block, b: F.struct(block.alias("block"), total(F.slice(sums, F.lit(1), b)).alias("sum")))
    return F.flatten(F.transform(begun, lambda x: F.transform(x.block, lambda _, i: x.sum + total(F.slice(x.block, F.lit(1), i)))))


def matches(text: Column, pattern: str, hint: str) -> Column:
    """All matches from left to right: ``start, end, value`` and the characters ``before`` and ``after``."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
    parts = F.transform(found, lambda m, i: F.struct(m.alias("value"), F.get(between, i).alias("gap"), F.get(between, i + 1).alias("next")))

    def placed(x: Column) -> Column:
        starts = length_before(F.transform(x, lambda p: F.char_length(p.gap) + F.char_length(p.value)))
        return F.zip_with(x, starts, lambda p, s: F.struct(
            (s + F.char_length(p.gap)).alias("start"), (s + F.char_length(p.gap) + F.char_length(p.value)).alias("end"),
            p.value.alias("value"), F.right(p.gap, F.lit(CONTEXT)).alias("before"), F.left(p.next, F.lit(2)).alias("after")))

    # A one-element array binds the matches to a name, so that they are found once.
    located = F.get(F.transform(F.array(parts), lambda x: F.when(F.size(x) > 0, placed(x))), 0)
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return F.coalesce(F.when(text.rlike(hint), located), none)


def is_valid(kind: str) -> Callable[[Column], Column]:
    """The check that a match of a fixed pattern must pass."""
    return lambda x: valid(kind, x.value)


def as_span(kind: str) -> Callable[[Column], Column]:
    return lambda x: F.struct(x.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x.end.alias("end"))


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda s: s.kind == KINDS.index(kind)


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def votes(x: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 for a credential, -1 against it, 0 for none."""
    digits = F.char_length(F.regexp_replace(x.value, "[^0-9]+", "")) / F.char_length(x.value)
    return {
        "format": F.when(x.value.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z]{4}[A-Z0-9]{16})$"), 1).when(x.value.rlike("[/_+-]"), -1).otherwise(0),
        "gazetteer": F.when(x.before.rlike(GAZETTEER), 1).otherwise(0),
        "signs": F.when(x.before.rlike(r"[=:]\s*[\"']?$"), 1).when(x.before.rlike(r"[\s(]$"), 0).otherwise(-1),
        "mixture": F.when(x.value.rlike("[a-z]{7}"), -1).when(digits.between(0.1, 0.9), 1).otherwise(0),
    }


def features(x: Column) -> dict[str, Column]:
    return {
        "length": F.least(F.floor(F.char_length(x.value) / 8), F.lit(8)).cast("int"),
        "alphabet": (F.when(x.value.rlike("[a-z]"), 1).otherwise(0) + F.when(x.value.rlike("[A-Z]"), 2).otherwise(0) + F.when(x.value.rlike("[/_+-]"), 4).otherwise(0)),
        "before": F.when(x.before.rlike(r"\s$"), 0).when(x.before.rlike(r"[\"']$"), 1).when(x.before.rlike("[=:]$"), 2).otherwise(3),
    }


def judged_candidates(text: Column) -> Column:
    """All candidates for credentials with their votes and features."""
    return F.transform(matches(text, CANDIDATE, CANDIDATE_HINT), lambda x: F.struct(
        x.start.alias("start"), x.end.alias("end"), *[v.alias(k) for k, v in {**votes(x), **features(x)}.items()]))


def estimate_likelihoods(counts: list[dict], rounds: int = 50) -> list[float]:
    """For each row of votes with its number ``n``: how likely it is a credential.

    Labelers err independently, each in its own way.  The start takes the majority's side.
    """
    likely = [1 / (1 + exp(-2.0 * sum(r[v] for v in LABELERS))) for r in counts]
    for _ in range(rounds):
        tables = class_tables(counts, likely, LABELERS)
        likely = [posterior(tables, r) for r in counts]
    return likely


def class_tables(counts: list[dict], likely: list[float], columns: list[str]) -> dict:
    """Log-odds that each value of each column, and a candidate at all, speaks for a credential.

    Both sides are smoothed towards a value's share of all candidates, so that being rare speaks for neither.
    """
    yes, no = (sum(r["n"] * p for r, p in zip(counts, side)) for side in (likely, [1 - p for p in likely]))
    tables = {"": {None: log((yes + 1) / (no + 1))}}
    for column in columns:
        values = {r[column] for r in counts}
        tables[column] = {}
        for value in values:
            own = [(r["n"], p) for r, p in zip(counts, likely) if r[column] == value]
            usual = len(values) * sum(n for n, _ in own) / (yes + no)
            tables[column][value] = log((sum(n * p for n, p in own) + usual) / (yes + len(values))) - log((sum(n * (1 - p) for n, p in own) + usual) / (no + len(values)))
    return tables


def posterior(tables: dict, row: dict) -> float:
    odds = sum(table[row[column]] if column else table[None] for column, table in tables.items())
    return 1 / (1 + exp(-max(-60.0, min(60.0, odds))))


def train_classifier(candidates: DataFrame) -> dict:
    """Log-odds for votes and features, from all candidates of the array column ``candidates``."""
    rows = candidates.select(F.explode("candidates").alias("c")).groupBy(*[F.col(f"c.{k}").alias(k) for k in (*LABELERS, *FEATURES)]).agg(F.count(F.lit(1)).alias("n")).collect()
    counts = [r.asDict() for r in sorted(rows)]
    return class_tables(counts, estimate_likelihoods(counts), [*LABELERS, *FEATURES]) if counts else {}


def is_credential(tables: dict, x: Column) -> Column:
    """The classifier as an expression on a candidate."""
    if not tables:
        return F.lit(False)
    odds = F.lit(tables[""][None])
    for column in (*LABELERS, *FEATURES):
        weight = F.lit(0.0)
        for value, w in tables[column].items():
            weight = F.when(x[column] == value, w).otherwise(weight)
        odds = odds + weight
    return odds > 0


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``start, kind, end`` in text order; ``kind`` counts in ``KINDS``."""
    text = F.coalesce("text", F.lit(""))
    base = [F.transform(F.filter(matches(text, pattern, HINTS[kind]), is_valid(kind)), as_span(kind)) for kind, pattern in PATTERNS.items()]
    found = staged(documents.select("doc_id", F.concat(*base).alias("base"), judged_candidates(text).alias("candidates")), "spans")
    tables = train_classifier(found)
    added = F.filter("candidates", lambda x: is_credential(tables, x))
    return found.select("doc_id", F.array_sort(F.concat("base", F.transform(added, as_span("secret")))).alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every piece of personal data in ``text`` replaced by its kind in angle brackets."""
    checkpoint_dir(documents.sparkSession)
    tables = train_classifier(documents.select(judged_candidates(F.coalesce("text", F.lit(""))).alias("candidates")))

    def replaced(text: Column, kind: str, pattern: str, hint: str, chosen) -> Column:
        found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
        parts = F.transform(found, lambda m, i: F.struct(m.alias("value"), F.right(F.get(between, i), F.lit(CONTEXT)).alias("before"), F.get(between, i).alias("gap")))
        kept = F.transform(parts, lambda x: F.concat(x.gap, F.when(chosen(x), F.lit(f"<{kind}>")).otherwise(x.value)))
        return F.when(text.rlike(hint), F.concat(F.array_join(kept, ""), F.element_at(between, -1))).otherwise(text)

    def credential(x: Column) -> Column:
        judged = F.struct(*[v.alias(k) for k, v in {**votes(x), **features(x)}.items()])
        return is_credential(tables, judged)

    out = documents.withColumn("text", replaced(F.col("text"), "secret", CANDIDATE, CANDIDATE_HINT, credential))
    for kind in ("email", "phone", "ip", "card"):
        out = out.withColumn("text", replaced(F.col("text"), kind, PATTERNS[kind], HINTS[kind], is_valid(kind)))
    return out


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_documents(spark, tables_dir))
    counts = [F.size(F.filter("spans", of_kind(kind))).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("spans", lambda s: s.kind < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
