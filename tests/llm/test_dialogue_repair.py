"""Conversation repair against a search over plain edit texts.  All chat turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from staymart.llm.dialogue_repair import NOTHING, SEGMENT_ROWS, best_ways, chain, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\v\f\r"
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
FULL = {"u": "user", "a": "assistant"}


def faults_of(turns: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def least_edits(turns: list[tuple], faults: list[str | None]) -> tuple[int, str, tuple]:
    """The cheapest edits, then the least text of them, by trying all ways state by state."""

    def with_insertions(best: dict) -> dict:
        best = dict(best)
        for _ in range(3):
            for state, (cost, audit, kept) in list(best.items()):
                for initial, after in FOLLOWS[state].items():
                    if initial in FULL:
                        new = cost + 3, audit + "I", (*kept, f"{FULL[initial]}:")
                        best[after] = min(best.get(after, new), new)
        return best

    best = {"": (0, "", ())}
    for (_, role, text), fault in zip(turns, faults, strict=True):
        reached: dict = {}
        for state, (cost, audit, kept) in with_insertions(best).items():
            ways = [(state, (cost + 4, audit + "D", kept))]
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                if role[:1] in FOLLOWS[state]:
                    ways.append((FOLLOWS[state][role[:1]], (cost + extra, audit + "K", (*kept, f"{role}:{text}"))))
                for initial, full in FULL.items():
                    if initial in FOLLOWS[state]:
                        ways.append((initial, (cost + extra + 3, audit + "R", (*kept, f"{full}:{text}"))))
            for after, way in ways:
                reached[after] = min(reached.get(after, way), way)
        best = reached
    best = with_insertions(best)
    return min(best[s] for s in ("", "a") if s in best)


def expected(conv_id: int | None, turns: list[tuple]) -> tuple:
    faults = faults_of(turns)
    cost, audit, kept = least_edits(turns, faults)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    digest = sha256("\n".join(kept).encode()).hexdigest()
    return conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def made_up(rng: random.Random, n: int) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", "admin"]
    texts = ["Yes.", "No", " ", "", "Why?\n\n", "Go on! \t", "well,", *(f"Answer {i}." for i in range(40))]
    return [(3 * i // 2, rng.choice(roles), rng.choice(texts)) for i in range(n) if i % 3 != 1 or i == 1]


def test_conversations_match_a_plain_search(spark):
    rng = random.Random(13)
    talks = {i: made_up(rng, rng.randint(0, 14)) for i in range(150)}
    talks[500] = made_up(rng, 3 * SEGMENT_ROWS)
    talks[None] = [(None, "user", "No number."), (4, "assistant", "Fine.")]
    rows = [(i, *turn) for i, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(5)
    conversations = conversations.withColumn("segment", F.lit("own")).withColumn("my col", F.lit(1))
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = {r.conv_id: tuple(r) for r in repair_conversations(conversations, ids).collect()}
    assert found == {i: expected(i, turns) for i, turns in talks.items()}


def test_nulls_are_a_space_and_lost_conversations_are_reported(spark):
    rows = [(1, 1, None, "Hello."), (1, 2, "assistant", None)]
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    found = sorted(map(tuple, repair_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()))
    assert found[0] == expected(1, [(1, " ", "Hello."), (2, "assistant", " ")])
    assert found[1] == (2, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_segments_join_to_the_same_edits_as_a_whole():
    rng = random.Random(3)
    for _ in range(100):
        turns = made_up(rng, 30)
        rows = [(role[:1], fault) for (_, role, _), fault in zip(turns, faults_of(turns), strict=True)]
        cut = rng.randint(1, len(rows) - 1)
        later = [w for state in range(4) for w in best_ways(state, rows[cut:], {})]
        parts = [(cut, best_ways(NOTHING, rows[:cut], {})), (len(rows) - cut, later)]
        whole = chain([(len(rows), best_ways(NOTHING, rows, {}))])
        cost, edits = chain(parts)
        assert (cost, "".join(edits)) == (whole[0], whole[1][0])
