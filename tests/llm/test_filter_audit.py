"""The filter audit against a plain loop over documents and orders."""

import random
import re
from itertools import permutations

from shoplake.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, part string, mask long"  # the last two clash with inner names
LABELS = "doc_id long, quality int, toxic int"


def _rows():
    """Invented documents that fail the filters in many combinations."""
    rng = random.Random(3)
    rows = []
    for i in range(60):
        vocabulary = [f"w{k}" for k in range(rng.choice([5, 90, 500]))]
        words = [rng.choice(vocabulary) for _ in range(rng.choice([0, 30, 199, 200, 260]))]
        if rng.random() < 0.3:
            words = [w.upper() for w in words]
        rows.append((i, rng.choice([" ", "\n\t"]).join(words) + rng.choice(["", "", " 5 % | é"]), rng.choice(["en", "de", None, ""]), "x", 1))
    rows += [(100 + i, rows[i][1], "en", None, None) for i in range(0, 20, 3)] + [(200, None, "de", None, None), (201, "", None, None, None)]
    return rows + [rows[4], (None, rows[5][1], "fr", None, None)]


def _expected(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1} - {None}  # a document without an id has no label
    toxic = {i for i, _, t in labels if t == 1} - {None}
    docs = []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = set()
        if len(words) < 200:
            fails.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
            fails.add("C")
        if re.search("[#$%&*|]", text):
            fails.add("D")
        if i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows):
            fails.add("E")
        docs.append((lang or "", fails, i in good, i in toxic))
    out = []
    for part in {d[0] for d in docs}:
        table, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, letter in enumerate(order, 1):
                lost = [d for d in left if letter in d[1]]
                failing = [d for d in docs if d[0] == part and letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                total[letter] += len(lost)
                table.append((part, "".join(order), step, len(left), len(lost), len(failing) - len(lost),
                              sum(d[1] == {letter} for d in failing), sum(d[2] for d in lost), sum(d[3] for d in lost)))
        out += [(*row, total[row[1][row[2] - 1]]) for row in table]
    return sorted(out)


def test_equals_a_plain_loop(spark):
    rows = _rows()
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 110, 2)] + [(4, 1, 1), (4, None, None), (None, 1, 1), (999, 1, 1)]
    got = filter_audit.audit(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, LABELS))
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, labels)


def test_empty_table(spark):
    assert filter_audit.audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []
