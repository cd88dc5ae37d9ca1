"""License scans against plain loops over words and blocks."""

import random
import re

from shoplake.llm import licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, id string, content string"  # the last two clash with inner names


def _rows():
    """Invented prose with whole, damaged and scattered license notices."""
    rng = random.Random(11)
    notices = [n for texts in licenses.NOTICES.values() for n in texts]
    filler = ["the", "of", "software", "License", "under", "river", "is", "to", "4", "0", "Été", "ß"]
    rows = []
    for i in range(120):
        words = [rng.choice(filler) for _ in range(rng.choice([0, 5, 40, 300]))]
        for _ in range(rng.choice([0, 1, 1, 3])):
            notice = rng.choice(notices).split()
            notice = [w for w in notice if rng.random() < rng.choice([1, 0.85, 0.6])]
            at = rng.randint(0, len(words))
            words[at:at] = notice
        rows.append((i, rng.choice([" ", "\n", " * "]).join(words), "x", None))
    texts = [None, "", "...", "MIT-License mit\nlicense, Apache license", "mit licenses", "general public license" * 2, "MIT", "License"]
    rows += [(200 + i, text, None, None) for i, text in enumerate(texts)]
    return rows + [rows[3], (3, "other text, mit license", None, None), (None, rows[4][1], None, None), (None, None, None, None)]


def _expected(text):
    words = WORD.findall((text or "").translate(LOWER))
    base = [(k, label) for phrase, label in licenses.PHRASES.items()
            for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    best, labels = 0.0, {label for _, label in base}
    for label, texts in licenses.NOTICES.items():
        for notice in texts:
            notice = WORD.findall(notice.translate(LOWER))
            step = 1
            while step < len(notice):
                step *= 2
            for start in range(0, len(words), step):
                common = len(set(notice) & set(words[start : start + 2 * step]))
                if 100 * common >= 80 * len(set(notice)):
                    labels.add(label)
                    best = max(best, common / len(set(notice)))
    places = [k for k, _ in base]
    return (len(words), len(base), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)), 1.0 if base else best)


def test_equals_plain_loops(spark):
    rows = _rows()
    got = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = [(i, *_expected(text)) for i, text, *_ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {r.labels for r in got} >= {"", "cc", "bsd", "mpl", "mit"}


def test_long_text_with_many_notices(spark):
    text = "Released under the MIT License. " * 20_000
    row = licenses.find_licenses(spark.createDataFrame([(1, text, None, None)], SCHEMA)).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (100_000, 20_000, 3, 99_998)


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
