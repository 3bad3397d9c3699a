"""Conversation repair against all possible edits of short conversations, and on odd rows.

All turns are made up for the tests, with faults on purpose.
"""

import hashlib
import itertools
import random
import re

from gapwatch.llm.conversation_repair import BREAKS_OFF, MUST_GO, SOUND, cheapest_edits, repair, with_digests

SOUND_ROLES = re.compile("(s?(ua)+)?")


def all_edits(turns, most_inserted):
    """Cost and letters of the best edits, from a list of every way to edit the turns."""
    found = []
    gaps = [[g for n in range(most_inserted + 1) for g in itertools.product("ua", repeat=n)] for _ in range(len(turns) + 1)]
    choices = [[("D", 2, "")] + ([] if fault == MUST_GO else [(letter, cost + 5 * (fault == BREAKS_OFF), to) for letter, cost, to in
                                                              [("K", 0, role), ("R", 1, "u"), ("R", 1, "a")]]) for role, fault in turns]
    for inserted in itertools.product(*gaps):
        if sum(map(len, inserted)) > most_inserted:
            continue
        for chosen in itertools.product(*choices):
            roles, letters, cost = "".join(inserted[0]), "I" * len(inserted[0]), 5 * sum(map(len, inserted))
            for (letter, price, to), more in zip(chosen, inserted[1:]):
                roles, letters, cost = roles + to + "".join(more), letters + letter + "I" * len(more), cost + price
            if SOUND_ROLES.fullmatch(roles):
                found.append((cost, letters))
    return min(found)


def test_cheapest_edits_equal_all_edits():
    chance = random.Random(5)
    for _ in range(300):
        turns = [(chance.choice("suuaat"), chance.choice([SOUND, SOUND, SOUND, MUST_GO, BREAKS_OFF])) for _ in range(chance.randint(0, 4))]
        assert cheapest_edits(turns) == all_edits(turns, 2), turns


def test_a_long_conversation_is_solved():
    chance = random.Random(1)
    turns = [(chance.choice("ua"), chance.choice([SOUND, SOUND, MUST_GO, BREAKS_OFF])) for _ in range(20_000)]
    cost, audit = cheapest_edits(turns)
    assert len(audit.replace("I", "")) == len(turns) and cost > 0


def test_repair_of_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (2, 4, "user", "Are you there"), (2, 7, "user", "Hello?"), (2, None, "assistant", " \n"), (2, 8, "assistant", "Yes!"),
        (3, 0, None, None), (4, 5, "user", "Alone?"), (None, 1, "user", "x" * 100_000 + "."), (None, 2, "assistant", "Long."),
    ]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn int, role string, text string, place int, report string")
    fixed = repair(table)
    kept = {}
    for r in fixed.where("place > 0").orderBy("place").collect():
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    assert kept[1] == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello.")]
    assert kept[2] == [("user", "Hello?"), ("assistant", "Yes!")]
    assert 3 not in kept and 4 not in kept and len(kept[None]) == 2
    got = {r.conv_id: r for r in with_digests(fixed).collect()}
    assert [got[i].audit for i in (1, 2, 3, 4, None)] == ["KKKD", "DDKK", "D", "D", "KK"]
    assert got[2].asDict() | {"repaired_sha256": ""} == {
        "conv_id": 2, "gaps": 2, "blank": 1, "duplicate": 0, "truncated": 1, "illegal": 1, "cost": 4, "audit": "DDKK", "repaired_sha256": ""}
    for i, r in got.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept.get(i, [])).encode()).hexdigest()
    assert with_digests(repair(table.limit(0))).count() == 0
