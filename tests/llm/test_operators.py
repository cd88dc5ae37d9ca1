"""The text operators against brute-force versions, on small tables made up for these tests."""

import hashlib
import os
import random
import re
from array import array
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import (
    byte_repeats, exact_dedup, language, ngram_join, packing, quality, queries, repeats, sanitise, token_counts, unigram, word_repeats,
)
from shoplake.llm.word_tokenizer import token_ids, token_memo

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = re.compile("[^\x20\x09-\x0D]+")


def _prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "the", "of", "tall", "Été", "walks,", "home.\n", "x"]) + rng.choice(["", "", str(rng.randint(0, 99))]) for _ in range(n))


def _rows():
    """Invented documents: prose, exact and near copies, shared passages, nulls, empty and repeated rows."""
    rng = random.Random(7)
    texts = [_prose(rng, rng.randint(3, 150)) for _ in range(25)]
    long = _prose(rng, 4000)
    shared = _prose(rng, 40)
    texts += [texts[3], texts[3], None, "", "   ", "\n", "one two", "One  TWO", long, long.replace("river", "brook", 3)]
    texts += [f"{_prose(rng, 30)} {shared} {_prose(rng, 30)}" for _ in range(4)] + ["ab " * 60, "\0 ▁ <s> é" * 3]
    rows = [(i, t, f"h{i % 2}", "x", i) for i, t in enumerate(texts)]
    return rows + [rows[5]]


SCHEMA = "doc_id long, text string, source string, id string, digest long"  # the last two clash with inner names


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


OPERATORS = {
    "counts": lambda d: token_counts.count_tokens(d, PIECES),
    "encode": lambda d: unigram.encode(d, PIECES, ranked=True),
    "copies": exact_dedup.copy_groups,
    "drop_copies": exact_dedup.drop_copies,
    "similar": ngram_join.similar_documents,
    "drop_similar": ngram_join.drop_similar,
    "bytes": byte_repeats.remove_repeated_bytes,
    "words": word_repeats.remove_repeated_words,
    "pack": lambda d: packing.pack(d, WORDS),
    "judge": quality.judge,
    "keep_good": quality.keep_good,
    "spans": lambda d: sanitise.find_spans(d, carry=["doc_id"]),
    "sanitise": sanitise.sanitise,
    "identify": lambda d: language.identify(d, language.learn_profiles(d, lang_col="source")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_null_columns(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []
    nulls = spark.createDataFrame([(None, None, None, None, None), (None, "a b", None, None, None), (1, None, None, None, None)], SCHEMA)
    found = OPERATORS[name](nulls).count()
    assert found == 3 if not name.startswith(("drop", "keep")) else found <= 3


def test_counts_equal_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = sorted(tuple(r) for r in token_counts.count_tokens(docs, PIECES).collect())
    assert got == sorted((i, len((t or "").encode()), len(model.encode(t or "")), len(model.encode(t or "")) > 4096) for i, t, *_ in _rows())


def test_encoding_is_the_best_and_decodes(docs):
    encoded = unigram.encode(docs, PIECES, ranked=True)
    texts = {i: t or "" for i, t, *_ in _rows()}
    for row in unigram.decode(encoded, PIECES).collect():
        assert row.text == texts[row.doc_id].replace("▁", " ")
    # The same file read as a unigram model; its n-best search is an exact Viterbi search.
    with open(PIECES, "rb") as file:
        raw = file.read()
    at = raw.rfind(b"\x18\x02")
    model = sentencepiece.SentencePieceProcessor(model_proto=raw[:at] + b"\x18\x01" + raw[at + 2 :])
    words = ["there", "unbelievable", "stonewalls", "a", "thealyhe", "walks,"]
    for word, ids in zip(words, unigram.Vocabulary(raw, ranked=False).encode_words(words), strict=True):
        assert array("i", ids).tolist() == model.nbest_encode(word, nbest_size=2)[0]


def test_every_document_decodes_to_its_text(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: (r.text or "").replace("▁", " ") for r in queries.documents(spark, folder).collect()}
    found = queries.document_encoding(spark, folder, os.path.dirname(PIECES)).collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}


def test_exact_copies(docs):
    groups = {}
    for i, t, *_ in _rows():
        groups.setdefault(t or "", []).append(i)
    for r in exact_dedup.copy_groups(docs).collect():
        text = next(t for t, ids in groups.items() if r.doc_id in ids)
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_similar_documents(docs):
    sets = {}
    for i, t, *_ in _rows():
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_ngrams, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_large_families_are_joined_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_PART", 4)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1 :])) for i in range(30)]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_links_of_a_block_connect_all_similar_sets():
    rng = random.Random(8)
    for _ in range(60):
        seeds = [rng.sample(range(200), 30) for _ in range(rng.randint(1, 4))]
        sets = [np.unique([rng.randrange(200) if rng.random() < 0.07 else g for g in rng.choice(seeds)]).astype(np.uint64) for _ in range(25)]
        wanted = list(range(25))
        found = list(wanted)

        def join(group, a, b):
            old, new = group[a], group[b]
            group[:] = [new if g == old else g for g in group]

        for a in range(25):
            for b in range(a):
                if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b])):
                    join(wanted, a, b)
        links = ngram_join.search_block(list(range(25)), sets)
        for a, b in links:
            assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
            join(found, a, b)
        assert len({*zip(found, wanted, strict=True)}) == len({*found}) == len({*wanted})


def test_divide_skip():
    rng = random.Random(1)
    for _ in range(200):
        lists = [sorted(rng.sample(range(30), rng.randint(0, 20))) for _ in range(12)]
        least, counts = rng.randint(1, 10), Counter()
        for numbers in lists:
            counts.update(numbers)
        assert ngram_join.divide_skip(lists, least) == sorted(n for n, c in counts.items() if c >= least)


def test_repeated_bytes(docs):
    texts = {i: (t or "").encode() for i, t, *_ in _rows()}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(texts[i][k : k + 50], i)
    for r in byte_repeats.remove_repeated_bytes(docs).collect():
        text, gone = texts[r.doc_id], set()
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < r.doc_id:
                gone.update(range(k, k + 50))
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), len(gone), sum(k - 1 not in gone for k in gone))


def test_windows_have_two_hashes():
    data = np.random.default_rng(1).integers(0, 256, 5000, np.uint8)
    bounds = np.array([0, len(data)])
    symbols = byte_repeats._read(data, bounds)
    cut = repeats.segments(symbols, 25)
    _, items = repeats._windows(symbols, cut, np.arange(len(cut.first)), np.zeros(1, np.int64), 25)
    assert len(set(items.key)) == len(set(items.kind)) == len(items.key) and not np.any(items.key == items.kind)


def test_repeated_words(docs):
    seen, expected = set(), {}
    for i, t in sorted({i: t or "" for i, t, *_ in _rows() if i != 5}.items()):
        w, gone = WORD.findall(t), set()
        for k in range(len(w) - 19):
            if tuple(w[k : k + 20]) in seen:
                gone.update(range(k, k + 20))
            seen.add(tuple(w[k : k + 20]))
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = word_repeats.remove_repeated_words(docs.filter("doc_id != 5")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_packing(docs):
    tokenizer = Tokenizer.from_file(WORDS)
    texts = {i: t or "" for i, t, *_ in _rows()}
    rows = packing.pack(docs, WORDS, capacity=300).collect()
    whole, sequences = {}, {}
    for r in rows:
        whole.setdefault(r.doc_id, {})[r.start] = array("I", r.ids).tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, parts in whole.items():
        ids = [t for _, part in sorted(parts.items()) for t in part]
        assert ids == tokenizer.encode(texts[i], add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 300
    rooms = []  # of first-fit decreasing, which may not do better
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((k for k, room in enumerate(rooms) if room >= length), None)
        if at is None:
            rooms.append(300 - length)
        else:
            rooms[at] -= length
    assert len(sequences) <= len(rooms)


def test_packing_of_few_pieces_is_the_best():
    def fewest(pieces, rooms):
        """Sequences of 20 for these pieces, all ways tried."""
        if not pieces:
            return len(rooms)
        ways = [rooms[:k] + (room - pieces[0],) + rooms[k + 1 :] for k, room in enumerate(rooms) if room >= pieces[0]]
        return min(fewest(pieces[1:], tuple(sorted(way))) for way in {*ways, (*rooms, 20 - pieces[0])})

    count = lambda pieces, capacity: sum(times for _, times in packing.pack_lengths(Counter(pieces), capacity))
    assert count([70, 45, 43, 29, 28, 28, 27, 10, 10, 10], 100) == 3
    rng = random.Random(8)
    for _ in range(150):
        pieces = sorted((rng.choice([3, 4, 5, 6, 7, 8, 9, 11]) for _ in range(8)), reverse=True)
        found = packing.pack_lengths(Counter(pieces), 20)
        assert sorted((size for filling, times in found for size in filling * times), reverse=True) == pieces
        assert count(pieces, 20) == fewest(pieces, ())


def test_word_tokenizer_equals_the_library():
    tokenizer = Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as file:
        memo = token_memo(file.read())
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("aB.,' é\n1²́!sΣ<|>-_\t", k=25))
        assert array("I", token_ids(text, memo)).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_stops_after_every_letter():
    tokenizer = Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as file:
        memo = token_memo(file.read())
    texts = [f"{chr(c)}{stop}" for c in range(0x110000) if chr(c).isalnum() for stop in ".,"]
    wanted = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [t for t, w in zip(texts, wanted, strict=True) if array("I", token_ids(t, memo)).tolist() != w.ids] == []


def test_quality_counts(docs):
    texts = {i: t or "" for i, t, *_ in _rows()}
    for r in quality.judge(docs).collect():
        w = WORD.findall(texts[r.doc_id])
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))


def test_boilerplate_is_removed_and_empty_shells_rejected(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_DOCUMENTS_PER_LINE", 5)
    letters = lambda *n: "".join(chr(97 + k % 26) + chr(97 + k // 26) for k in n)
    menu = " ".join(f"menu{letters(i)}" for i in range(45))
    own = [" ".join(letters(i, k) for k in range(90 if i < 8 else 6)) for i in range(10)]
    rows = [(i, f"{menu}\n{text}", "h") for i, text in enumerate(own)]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in kept} == dict(enumerate(own[:8]))


def test_pages_made_mostly_of_one_menu_are_rejected(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    menu = " ".join(word() for _ in range(60))
    # Invented pages: the menu with a few words of their own, and whole texts of another kind.
    rows = [(i, f"{menu}\n{' '.join(word() for _ in range(15))}", "h") for i in range(400)]
    rows += [(i, " ".join(word() for _ in range(80)), "h") for i in range(400, 600)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in quality.keep_good(pages).collect()} == {i: text for i, text, _ in rows[400:]}
    assert {r.doc_id for r in quality.judge(pages).filter("kept").collect()} == set(range(400, 600))


def test_near_copies_keep_their_shared_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_DOCUMENTS_PER_LINE", 5)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base = [[word() for _ in range(20)] for _ in range(15)]
    rows = []
    for i in range(60):  # one invented text with two words changed in each copy
        lines = [list(line) for line in base]
        for _ in range(2):
            rng.choice(lines)[rng.randrange(20)] = word()
        rows.append((i, "\n".join(map(" ".join, lines)), "h"))
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in kept} == {i: text for i, text, _ in rows}


def test_boilerplate_is_a_share_of_its_own_host(spark):
    rng = random.Random(6)
    own = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))
    # Invented pages: a notice on a tenth of host a, a plain sentence on a twenty-fifth of b and on all of c.
    rows = [(f"{own()}\n{i}", "a", "the usual notice" if i % 10 == 0 else "") for i in range(300)]
    rows += [(f"{own()}\n{i}", "b", "so it goes." if i % 25 == 0 else "the usual notice" if i == 1 else "") for i in range(3000)]
    rows += [(own(), "c", "so it goes.") for _ in range(30)]
    table = [(i, f"{text}\n{line}" if line else text, host) for i, (text, host, line) in enumerate(rows)]
    kept = {r.doc_id: r.text for r in quality.keep_good(spark.createDataFrame(table, "doc_id long, text string, source string")).collect()}
    assert kept == {i: rows[i][0] if host in "ac" else text for i, text, host in table}


PERSONAL = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def _personal(text):
    """Personal data by plain patterns, leftmost first, each match checked afterwards."""
    for kind, pattern in PERSONAL.items():
        for match in pattern.finditer(text):
            digits = [int(c) for c in match[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if {
                "email": True,
                "ip": kind == "ip" and all(int(part) < 256 for part in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                yield kind, match.start(), match.end()


def test_personal_data_equals_the_patterns(spark, tmp_path):
    rng = random.Random(10)
    parts = ["a@b.c", "x.y", "@", ".", "-", " ", "+", "1", "25", "256", "10.0.0.1", "4111 1111 1111 1111", "(0)", "é", "\n", "+44 20 7946 0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(4000)]
    for text in texts:
        assert sanitise.find_entities(text) == list(_personal(text))
    rows = [*enumerate(texts[:200]), (200, None), (201, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.personal_data(spark, str(tmp_path)).collect():
        found = list(_personal(dict(rows)[r.doc_id] or ""))
        base = [f"{k}:{a}:{b}" for k, a, b in found]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, *_ in found) for kind in PERSONAL)
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}


def test_near_words_of_very_many_entities():
    # An invented log of addresses; long words and wide gaps do not cut the surroundings short.
    text = " ".join(f"{'x' * 300} {' ' * 300} host{chr(97 + i % 26)} 10.0.{i // 250}.{i % 250}" for i in range(40_000))
    spans = sanitise.find_ips(text)
    near = sanitise.near_words(text, spans)
    missing = (6 + 4 + 2) + (2 + 4 + 6 + 8)  # before the first addresses, after the last ones
    assert len(spans) == 40_000 and len(near) == 16 * 40_000 - missing


def test_personal_data_and_revealing_words(spark):
    # Invented people; the card number is a public test number.
    rng = random.Random(3)
    filler = lambda: " ".join(rng.choice(["calm", "wide", "grey", "soft"]) + rng.choice("abcdefgh") * 3 for _ in range(10))
    rows = [(i, f"{filler()} ask Quentin at quentin@mail.example or +44 20 7946 0{i}12 now") for i in range(5)]
    rows += [(i, filler()) for i in range(5, 60)] + [(60, "4111 1111 1111 1111, 10.0.0.1 300.1.1.1"), (61, None)]
    texts = {r.doc_id: r.text for r in sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Quentin" not in texts[i] and "[EMAIL]" in texts[i] and "[PHONE]" in texts[i] for i in range(5))
    assert all(texts[i] == t for i, t in rows[5:60])
    assert texts[60] == "[CARD], [IP] 300.1.1.1" and texts[61] is None


def test_revealing_words_are_taken_out_wherever_they_stand(spark):
    # An invented person and address.
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choice(["calm", "wide", "grey", "soft"]) + rng.choice("abcdefgh") * 3 for _ in range(n))
    rows = [(i, f"{filler(10)} ask Quentin at quentin@mail.example now {filler(20)} Quentin {filler(5)}") for i in range(5)]
    rows += [(5, f"{filler(9)} QUENTIN {filler(9)}")] + [(i, filler(10)) for i in range(6, 200)]
    texts = {r.doc_id: r.text for r in sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not [i for i, text in texts.items() if "quentin" in text.lower()]
    assert all(texts[i] == t for i, t in rows[6:])


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    profiles = language.learn_profiles(docs.filter("doc_id % 5 != 0"))
    found = language.identify(docs.filter("doc_id % 5 = 0"), profiles).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang_pred = lang").count() >= 0.97 * found.filter("lang is not null").count()


def test_texts_without_letters_have_no_language(spark):
    learned = spark.createDataFrame([("the river and the stone", "en"), ("der Fluss und der Stein", "de")], "text string, lang string")
    texts = {"½": "und", "² ③ Ⅷ": "und", "1, 2 _": "und", "": "und", "½the²river": "en"}
    found = language.identify(spark.createDataFrame([(t,) for t in texts], "doc_id string").withColumn("text", F.col("doc_id")),
                              language.learn_profiles(learned))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == texts
