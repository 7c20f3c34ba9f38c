"""Benchmark passages in documents against a brute-force scan; all texts are made up for the tests."""

import random
import re

from adtrail.llm.decontamination import cut_passages, drop_contaminated, find_overlap

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, tests, window=10):
    own, inside, items = words(text), set(), set()
    for item, test in tests:
        test = words(test)
        size = min(window, len(test))
        runs = {tuple(test[k:k + size]) for k in range(len(test) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k:k + size]) in runs:
                inside |= set(range(k, k + size))
                items.add(item)
    return len(own), sorted(inside), sorted(i for i in items if i is not None)


def made_up(seed=3):
    rand = random.Random(seed)
    vocabulary = ["one", "Two", "drei", "É", "é", "ß", "42", "x", "ΣΑΣ", "σας", "İst"]
    make = lambda n: "".join(rand.choice(vocabulary) + rand.choice([" ", ", ", "\n", "--", "_"]) for _ in range(n))
    tests = [(n, make(rand.choice([10, 12, 30]))) for n in range(8)]
    tests += [(20, "É, alone"), (21, "alpha beta gamma delta"), (22, ""), (23, None), (24, "..."), tests[0], (25, tests[1][1]),
              (None, make(11)), (2, make(14))]
    docs = [None, "", " .,", "é alone", "É ALONE é Alone", "alpha beta alpha beta gamma, delta", make(9)]
    for _ in range(60):
        own = re.split("(?<= )", make(rand.randrange(40)))
        test = re.sub("[A-Za-z]", lambda m: m[0].swapcase(), rand.choice(tests)[1] or "").split(" ")
        at, first = rand.randrange(len(own) + 1), rand.choice([0, rand.randrange(len(test))])
        docs.append(rand.choice(["", "?!"]) + "".join(own[:at]) + " ".join(test[first:]) + " " + "".join(own[at:]))
    return list(enumerate(docs)) + [(None, docs[9]), (9, docs[10])], tests


def test_overlap_equals_brute_force(spark, monkeypatch):
    docs, tests = made_up()
    benchmark = spark.createDataFrame(tests, "item_id long, text string")
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, items int").repartition(3)
    expected = sorted((str(i), *brute_force(t, tests)) for i, t in docs)
    assert sum(bool(e[2]) for e in expected) > 20 and sum(not e[2] for e in expected) > 5

    def found():
        return sorted((str(r.doc_id), r.n_words, r.hits, sorted(r["items"])) for r in find_overlap(table, benchmark).collect())
    assert found() == expected
    # Several broadcast blocks give the same.
    monkeypatch.setattr("adtrail.llm.decontamination.BLOCK", 30)
    assert found() == expected


def test_contaminated_documents_and_passages_are_taken_out(spark):
    docs, tests = made_up(4)
    benchmark = spark.createDataFrame(tests, "item_id long, text string")
    table = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, hits string").repartition(3)
    clean = sorted(((str(i), t, "own") for i, t in docs if not brute_force(t, tests)[1]), key=repr)
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(((str(r[0]), r[1], r[2]) for r in kept.collect()), key=repr) == clean

    def cut(text):
        hits = set(brute_force(text, tests)[1])
        if not hits:
            return text
        pieces = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+[^0-9A-Za-z\x80-\U0010ffff]*", text)
        return re.match(r"[^0-9A-Za-z\x80-\U0010ffff]*", text)[0] + "".join(p for k, p in enumerate(pieces) if k not in hits)
    assert sorted((str(r.doc_id), str(r.text)) for r in cut_passages(table, benchmark).collect()) == \
        sorted((str(i), str(cut(t))) for i, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert [tuple(r) for r in find_overlap(docs, tests.limit(0)).collect()] == [(1, 3, [], [])]
    assert find_overlap(docs.limit(0), tests).count() == 0
