"""Repair the structure of conversations by the cheapest edits.

A sound conversation opens with at most one system turn and goes on in pairs of
a user and an assistant turn; an empty one is sound too.  Turns are known by the
first letter of their role.  In the order of the turns these edits may be made:

* ``D``, delete the turn (2); blank turns and repeats of an earlier role and text must go,
* ``I``, insert an empty user or assistant turn (5),
* ``K``, keep the turn (0),
* ``R``, give it the role user or assistant (1);
  a turn that stays although its text breaks off costs 5 more.

The edits are found by iterative-deepening A*: a depth-first search that tries
edits in ASCII order and gives up beyond a cost limit, which rises to the least
cost that was out of reach until some path is accepted.  The first accepted path
is the answer, so of equally cheap ones the ASCII-least wins.  What is known of
the least cost from each place on starts from conversations that may end after
any turn; places where the search failed keep the higher cost it has proven.

A conversation's turns are read twice in one sorted pass, first without texts.
A task so holds some hundred bytes for each turn of one conversation and never
its texts, however long they are.

NULL roles and texts count as one space.  Turns come by number, NULL first;
turns of one number by role and by a digest of the text.  Repeated rows are
duplicates.  Rows with a NULL ``conv_id`` are one conversation.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5
SOUND, MUST_GO, BREAKS_OFF = 0, 1, 2
# States of a conversation so far: nothing, a system turn, a user turn waits for an answer, whole pairs.
START, OPENED, ASKED, ANSWERED = range(4)
AWAITED = ["u", "u", "a", "u"]
NEXT = [ASKED, ASKED, ANSWERED, ASKED]
ROLES = {"u": "user", "a": "assistant"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}, audit: string>"
BATCH_CHARS = 8_000_000


def stay_cost(turn: tuple[str, int], role: str) -> int:
    """The cost of leaving a turn in where ``role`` is awaited."""
    return (turn[0] != role) * REROLE + (turn[1] == BREAKS_OFF) * BROKEN_OFF


def least_costs(turns: list[tuple[str, int]]) -> list[list[int]]:
    """A lower bound of the cost from each turn on in each state: the cost if the conversation may end anywhere."""
    start = user = assistant = 0
    bounds = [[0, 0, 0, 0]]
    for turn in reversed(turns):
        stays = turn[1] != MUST_GO
        ask, answer, begin = DELETE + user, DELETE + assistant, DELETE + start
        if stays:
            ask = min(ask, stay_cost(turn, "u") + assistant)
            answer = min(answer, stay_cost(turn, "a") + user)
            if turn[0] == "s":
                begin = min(begin, stay_cost(turn, "s") + user)
        user, assistant = min(ask, INSERT + answer), min(answer, INSERT + ask)
        start = min(begin, user)
        bounds.append([start, user, assistant, user])
    return bounds[::-1]


def edits_from(turns: list[tuple[str, int]], i: int, state: int):
    """Edits that may come next as ``letter, cost, next turn, next state``, in ASCII order."""
    if i < len(turns):
        yield "D", DELETE, i + 1, state
    yield "I", INSERT, i, NEXT[state]
    if i < len(turns) and turns[i][1] != MUST_GO:
        role, awaited = turns[i][0], AWAITED[state]
        extra = stay_cost(turns[i], role)
        if state == START and role == "s":
            yield "K", extra, i + 1, OPENED
        elif role == awaited:
            yield "K", extra, i + 1, NEXT[state]
        yield "R", REROLE + extra, i + 1, NEXT[state]


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``turns``, each a role's first letter and a fault."""
    bounds = least_costs(turns)
    while True:
        limit = bounds[0][START]
        path, open_places = [], [[0, START, 0, edits_from(turns, 0, START), None]]
        while open_places:
            place = open_places[-1]
            i, state, spent, edits, beyond = place
            if i == len(turns) and state in (START, ANSWERED):
                return spent, "".join(path)
            for letter, cost, j, after in edits:
                needed = cost + bounds[j][after]
                if spent + needed <= limit:
                    path.append(letter)
                    open_places.append([j, after, spent + cost, edits_from(turns, j, after), None])
                    break
                beyond = needed if beyond is None else min(beyond, needed)
                place[4] = beyond
            else:
                # All ways on are too dear: remember the least they would need.
                bounds[i][state] = max(bounds[i][state], beyond)
                open_places.pop()
                if open_places:
                    path.pop()
                    above = open_places[-1]
                    needed = spent - above[2] + bounds[i][state]
                    above[4] = needed if above[4] is None else min(above[4], needed)


def report_of(turns: list[tuple[str, int]], faults: dict[str, int], numbers: tuple) -> dict:
    """The report of one conversation; ``numbers`` are its least, greatest and distinct turn numbers."""
    least, greatest, distinct = numbers
    cost, audit = cheapest_edits(turns)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return {"gaps": 0 if least is None else greatest - least + 1 - distinct, **faults, "illegal": illegal, "cost": cost, "audit": audit}


class Conversation:
    """The turns of one conversation as they come by, first without and then with their texts."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.seen = conv_id, [], set()
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.least = self.greatest = None
        self.distinct = 0
        self.state, self.place, self.edit = START, 0, 0
        self.report = None

    def note(self, turn, role: str, digest: str, blank: bool, broken: bool) -> None:
        fault = "blank" if blank else "duplicate" if digest in self.seen else "truncated" if broken else None
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        self.turns.append((role[:1], SOUND if fault is None else BREAKS_OFF if fault == "truncated" else MUST_GO))
        if turn is not None:
            self.distinct += turn != self.greatest
            self.least, self.greatest = turn if self.least is None else self.least, turn

    def solve(self) -> dict:
        self.report = report_of(self.turns, self.faults, (self.least, self.greatest, self.distinct))
        self.turns, self.seen = [], set()
        return self.report

    def added(self, role: str, text: str) -> tuple:
        self.state = OPENED if self.state == START and role[:1] == "s" else NEXT[self.state]
        self.place += 1
        return self.conv_id, self.place, role, text, None

    def inserted(self):
        """Turns to insert before the next one."""
        audit = self.report["audit"]
        while self.edit < len(audit) and audit[self.edit] == "I":
            self.edit += 1
            yield self.added(ROLES[AWAITED[self.state]], "")

    def rewritten(self, role: str, text: str):
        """What the next turn becomes, with turns inserted before it."""
        yield from self.inserted()
        letter = self.report["audit"][self.edit]
        self.edit += 1
        if letter != "D":
            yield self.added(ROLES[AWAITED[self.state]] if letter == "R" else role, text)


def repair(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, report``: of each conversation its report, then its repaired turns from place 1 on.

    The report has place 0 and counts gaps in the turn numbers, blank,
    duplicate and broken-off turns (each turn by its first fault) and illegal
    neighbours, with the edits and their cost.  A conversation's rows lie
    together and in order.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    trimmed = F.btrim(text, F.lit(SPACES))
    rows = conversations.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
        F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"),
        (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("broken"),
    )
    twice = rows.withColumn("reading", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("text", F.when(F.col("reading") == 1, F.col("text")))
    order = ["conv_id", "reading", F.col("turn").asc_nulls_first(), "role", "digest"]
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, place bigint, role string, text string, report {REPORT}"

    def repaired(batches):
        out, size, now = [], 0, None
        names = ["conv_id", "place", "role", "text", "report"]

        def flush():
            columns = list(zip(*out)) if out else [[]] * 5
            report = pa.struct([*[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())])
            kinds = [id_type, pa.int64(), pa.string(), pa.string(), report]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, turn, own_role, own_text, digest, blank, broken, reading in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv_id != now.conv_id or reading == 0 and now.report:
                    if now:
                        out.extend(now.inserted())
                    now = Conversation(conv_id)
                if reading == 0:
                    now.note(turn, own_role, digest, blank, broken)
                    continue
                if now.report is None:
                    out.append((conv_id, 0, None, None, now.solve()))
                out.extend(now.rewritten(own_role, own_text))
                size += len(own_text) + 100
                if size >= BATCH_CHARS:
                    yield flush()
                    out, size = [], 0
        if now:
            out.extend(now.inserted())
            yield flush()

    return twice.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(repaired, schema)


def with_digests(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that :func:`repair` returned: its report and the SHA-256 of its repaired turns.

    Turns are written ``role:text`` and joined by line ends.
    """
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, report {REPORT}, repaired_sha256 string"

    def digests(batches):
        head, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text, report in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if head:
                        done.append((*head, digest.hexdigest()))
                    head, digest = (conv_id, report), hashlib.sha256()
                else:
                    digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            kinds = [batch.schema.field("conv_id").type, batch.schema.field("report").type, pa.string()]
            columns = list(zip(*done)) if done else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "report", "repaired_sha256"])
        if head:
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip((*head, digest.hexdigest()), kinds)], ["conv_id", "report", "repaired_sha256"])

    return repaired.mapInArrow(digests, schema).select("conv_id", "report.*", "repaired_sha256")
