"""The conversation trie against plain loops over all beginnings."""

import hashlib
import random
import re

import pytest

from shoplake.llm.conversation_trie import prefix_trie

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, depth string, node long"  # the last two clash with inner names


def _conversations():
    """Made-up chats that branch off one another at random turns; one is much longer than the others."""
    rng = random.Random(5)
    chats = {}
    for c in range(60):
        start = chats[rng.choice(list(chats))] if chats and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["hi there", "yes", "", "a  b\nc é"])) for _ in range(rng.randint(0, 5))]
        chats[c * 7001 - 700] = start[: rng.randint(0, 6)] + own
    chats[1_000_003] = chats[-700] + [("user", f"word {k % 3}") for k in range(70)]
    chats[1_000_004] = chats[1_000_003][:66] + [("user", "bye")]
    return chats


def _expected(chats):
    members = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {key: [other for other in members if other and other[:-1] == key] for key in members}

    def rolled(key):
        saved = (len(members[key]) - 1) * len(WORD.findall(key[-1][1])) if key else 0
        below = [totals[child] for child in children[key]]
        return (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))

    totals = {}
    for key in sorted(members, key=len, reverse=True):
        totals[key] = rolled(key)
    return sorted(
        (min(found), len(key), min(members[key[:-1]]) if key else None, len(found), len(children[key]), *totals[key],
         hashlib.sha256(",".join(str(c) for c in sorted(found) if len(chats[c]) == len(key)).encode()).hexdigest())
        for key, found in members.items()
    )


@pytest.mark.parametrize("band, run", [(16, 1024), (3, 4)])
def test_equals_plain_loops(spark, band, run):
    chats = _conversations()
    rows = [(c, 5 * d if d else None, role or None, text or None, "x", 1) for c, turns in chats.items() for d, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no chat", None, None))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*chats, None]], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, band=band, run=run)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == _expected(chats)


def test_repeated_turns_and_empty_table(spark):
    rows = [(1, 0, "user", "hi", None, None)] * 2 + [(2, 0, "user", "hi", None, None)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).select("conv_id", "depth", "n_convs", "saved_tokens").collect()
    assert sorted(map(tuple, got)) == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
