"""Corpus operators against brute force, exact round trips and held-out labels, odd rows included.

All texts, labels and chats here are made up for the tests.
"""

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adtrail.llm import packing, quality_rules, similarity_join, subword_classifier
from adtrail.llm.chat_format import format_chats
from adtrail.llm.license_scan import find_licenses
from adtrail.llm.queries import document_licenses, license_texts, ruled_documents
from adtrail.llm.sharding import assign_shards
from adtrail.llm.similarity_join import one_of_each, similar_documents
from adtrail.llm.token_ids import decode, encode
from adtrail.llm.url_filter import Rule, judge_urls
from adtrail.llm.vector_search import nearest

SYLLABLES = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"]


def invented_texts(count, seed=1):
    """Texts of random words, some of them edited copies of earlier ones, and odd ones."""
    rand = random.Random(seed)
    texts = [None, "", " \n\t", "one", "ONE", "a b c d", "x" * 5000, "<|endoftext|> é  b", "a b c d e"]
    while len(texts) < count:
        if rand.random() < 0.5:
            words = (rand.choice(texts) or "p q r").split()
            if words:
                words[rand.randrange(len(words))] = rand.choice(SYLLABLES)
        else:
            words = ["".join(rand.choices(SYLLABLES, k=3)) for _ in range(rand.randrange(5, 80))]
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(invented_texts(150)))
    rows += [rows[20], (None, rows[21][1]), (20, "another text of the same id and more")]
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, key string").repartition(3)


def test_similarity_join_finds_every_link(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    nodes = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(nodes)))
    for a, b in combinations(range(len(nodes)), 2):
        x, y = nodes[a][1], nodes[b][1]
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(nodes, group) if h == g and i is not None), default=None) for g in group}
    expected = sorted((str(i), len(s), str(least[g] if s else i)) for (i, s), g in zip(nodes, group))
    assert sorted((str(r[0]), r[1], str(r[2])) for r in similar_documents(docs).collect()) == expected
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for (_, s), g in zip(nodes, group) if s}) + sum(not s for _, s in nodes)


def test_few_pairs_are_compared_among_texts_just_under_the_limit(spark, monkeypatch):
    compared = []
    links = similarity_join._links

    def counted(pairs, *rest):
        compared[-1] += pairs.count()
        return links(pairs, *rest)
    monkeypatch.setattr(similarity_join, "_links", counted)
    rand = random.Random(5)
    base = [f"word{n}" for n in range(70)]
    for count in (150, 300):
        texts = []
        for n in range(count):
            words = list(base)
            for place in rand.sample(range(70), 2):
                words[place] = f"other{n}x{place}"
            texts.append((n, " ".join(words)))
        compared.append(0)
        found = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        grams = [{t[k:k + 5] for k in range(66)} for t in (tuple(t.split()) for _, t in texts)]
        group = list(range(count))
        for a, b in combinations(range(count), 2):
            if 100 * len(grams[a] & grams[b]) >= 75 * len(grams[a] | grams[b]):
                group = [group[a] if g == group[b] else g for g in group]
        assert {r.doc_id: r.component_id for r in found} == {n: group.index(g) for n, g in enumerate(group)}
    # All pairs would be 11175 and 44850; without the slices 7472 and 37163 are compared.
    assert compared[0] * 5 < 11175 and compared[1] * 5 < 44850


def test_packing_takes_very_long_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " " * 1_000_000 + "x"
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("start").collect()
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert b"".join(bytes(r.ids) for r in pieces) == np.array(ids + [0], "<u4").tobytes()


def test_packing_holds_each_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = sorted(np.array(library.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
                      for r in docs.collect())
    pieces = packing.pack(docs, path, length=64).persist()
    run = b"".join(bytes(r.ids) for r in packing.sequences(pieces).orderBy("sequence_id").collect())
    places = sorted((r.sequence_id * 64 + r.offset - r.start, r.doc_tokens) for r in pieces.collect())
    assert sorted(run[4 * a:4 * (a + n)] for a, n in dict(places).items()) == expected
    assert len(run) == sum(map(len, expected))


def test_encoding_equals_the_library_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in decode(encode(docs, path), path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_nearest_vectors_against_all_distances(spark):
    rand = np.random.default_rng(4)
    vectors = rand.standard_normal((300, 8)).astype(np.float32)
    vectors[50:120] = vectors[50]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == [0, 50, 100, 150, 200, 250]
    for q, near in found.items():
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        expected = [int(i) for i in np.lexsort((np.arange(300), far)) if i != q][:10]
        assert [near[k][0] for k in range(1, 11)] == expected


def test_quality_counts_and_held_out_labels(spark):
    rand = random.Random(3)
    good = [" ".join("".join(rand.choices(SYLLABLES, k=2)) for _ in range(60)) for _ in range(150)]
    bad = [re.sub(" ", "### ", t) for t in good[:70]] + [" ".join([w] * 30) for w in SYLLABLES * 4]
    rows = [(1, t) for t in good] + [(0, t) for t in bad]
    rand.shuffle(rows)
    train, rest = rows[:180], rows[180:]
    sample = spark.createDataFrame(train, "label int, text string")
    texts = pa.array([t for _, t in rest])
    labels = np.array([label for label, _ in rest]) == 1
    with np.errstate(over="ignore"):
        assert ((subword_classifier.fit(sample).scores(texts) >= 0.5) == labels).mean() > 0.95
        trees = quality_rules.fit(sample)
        assert ((trees.scores(quality_rules.measure(texts)[1]) >= 0.5) == labels).mean() > 0.95
        counts = quality_rules.measure(pa.array([None, "", "é# a\n\na b\na b", "a b c d e f g h " * 2]))[0].tolist()
    assert counts == [[0, 0, 0, 0, 0], [0, 0, 0, 0, 0], [6, 7, 1, 1, 0], [16, 16, 0, 0, 16]]


def test_pipeline_keeps_short_clean_texts(spark, scratch):
    rand = random.Random(5)
    good = [" ".join("".join(rand.choices(SYLLABLES, k=2)) for _ in range(rand.randrange(5, 60))) for _ in range(200)]
    texts = good + [re.sub(" ", "### ", t) for t in good]
    docs = spark.createDataFrame(list(enumerate([*texts, None, " "])), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.apply_quality_rules(spark, docs, scratch).collect()}
    assert kept == set(range(200))
    fixed = {r.doc_id for r in ruled_documents(spark, scratch).where("kept").collect()}
    assert fixed == {i for i in range(200) if len(good[i].split()) >= 20}


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 7 + 10).alias("size"),
                                    F.when(F.col("id") < 1000, 5).otherwise(F.xxhash64("id")).alias("hash"))
    shards = assign_shards(rows, 10, "size", "hash").groupBy("shard").agg(
        F.sum("size"), F.count("*"), F.min("slot"), F.max("slot"), F.count_distinct("slot")).collect()
    assert len(shards) == 10
    assert max(s[1] for s in shards) - min(s[1] for s in shards) <= 40
    assert all(s[3] == 0 and s[4] == s[2] - 1 and s[5] == s[2] for s in shards)
    assert assign_shards(rows.limit(0), 10, "size", "hash").count() == 0


def test_longest_url_rule_decides(spark):
    rules = [Rule("block", "org", "/"), Rule("allow", "example.org", "/en/"), Rule("block", "example.org", "/en/x")]
    cases = {"http://example.org/en/1?x": "allow", "http://WWW.Example.org/en/x1": "block", "http://badexample.org/en/1": "block",
             "http://example.org": "allow", "http://example.com/org/": "allow", None: "allow", "": "allow", "example.org/a": "allow",
             "http://a.org/" + "y" * 3000: "block"}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, rules).orderBy("page_id").collect()] == list(cases.values())


def test_licenses_are_found_inside_texts(spark):
    notice = "This work may be copied and changed by anyone who keeps this notice"
    texts = [None, "", "short", "w " * 300 + notice.upper() + " w" * 50, notice.replace("anyone", "people"), "may be copied and changed"]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [("own", notice)], share=0.4)
    rows = {r.doc_id: (r.license, r.share) for r in found.collect()}
    assert rows[3] == ("own", 1.0) and set(rows) == {3, 4}


def test_share_is_that_of_the_whole_license(spark):
    words = ["".join(random.Random(k).choices(SYLLABLES, k=4)) + str(k) for k in range(400)]
    part, most = words[96:112], words[:150] + ["someone", "else"] + words[170:]
    texts = [" ".join(["before"] * 700 + w + ["behind"] * 90) for w in (words, part, words[-5:], most, words[:200])]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [("long", " ".join(words))])
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {0, 3} and rows[0].share == 1 and 600 <= rows[0].first_word <= 700
    assert rows[3].share == (146 + 226) / 396


def test_bands_miss_no_window_that_holds_enough(spark):
    rand = random.Random(3)
    words = [f"{a}{b}" for a in SYLLABLES for b in SYLLABLES]
    known = [(f"own {size}", " ".join(rand.choices(words, k=size))) for size in (5, 8, 14, 30, 75, 200)]
    texts = [None, "", "one two"]
    for _ in range(60):
        parts = []
        for _, text in rand.sample(known, 2):
            part = text.split()
            for _ in range(rand.randrange(3)):
                part[rand.randrange(len(part))] = "changed"
            parts += rand.choices(words, k=rand.randrange(120)) + part[rand.randrange(3):]
        texts.append(" ".join(parts))

    def grams(text):
        w = (text or "").split()
        return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    expected = {}
    for n, text in enumerate(texts):
        for name, template in known:
            held, inside = set(grams(template)), grams(text)
            best = max((len(held & set(inside[i:i + len(held)])) for i in range(len(inside))), default=0) / len(held)
            if best >= 0.75:
                expected[n, name] = best
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known).collect()
    assert len(expected) > 60 and {(r.doc_id, r.license): r.share for r in found} == expected


def test_a_repeated_notice_counts_once_for_each_place(spark):
    notice = "this text may be copied by anyone"
    text = " ".join([notice, "and so on " * 20, notice, "and so on " * 20, notice])
    row = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), [("own", notice)]).first()
    assert (row.share, row.first_word, row.passages) == (1, 0, 3)


def test_whole_licenses_and_headers_are_known(spark, scratch):
    known = license_texts()
    rows = [(i, f"Copyright 2020 Some One\n{text}\n" + "code " * 50) for i, (_, text) in enumerate(known)] + [(99, "plain words " * 30)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    best = {}
    for r in document_licenses(spark, scratch).collect():
        best.setdefault(r.doc_id, {})[r.license] = r.share
    assert len(known) > 15 and set(best) == set(range(len(known)))
    assert all(best[i][name] == max(best[i].values()) == 1 for i, (name, _) in enumerate(known))


def test_results_follow_their_calls(spark):
    kind = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    tools = {"add": {"properties": {"n": {"type": "integer"}}, "required": ["n"]}}
    rows = [(1, 1, "user", "hi", None, None), (1, 2, "tool", "late", None, "b"),
            (1, 3, "assistant", None, [("a", "add", '{"n": 1}'), ("b", "add", '{ "n" : 2}')], None), (1, 5, "tool", "3", None, "a"),
            (1, 6, "tool", "?", None, "zz"), (1, 7, "assistant", None, [("c", "add", '{"n": "x"}')], None), (1, 8, None, None, None, None)]
    found = format_chats(spark.createDataFrame(rows, kind), tools).orderBy("conv_id", "place").collect()
    assert [(r.place.own_turn, r.status) for r in found] == [
        (1, "ok"), (3, "ok"), (5, "ok"), (2, "ok"), (6, "orphan"), (7, "invalid"), (8, "ok")]
    assert found[1].json == ('{"role":"assistant","tool_calls":[{"arguments":{"n":1},"id":"a","name":"add"},'
                             '{"arguments":{"n":2},"id":"b","name":"add"}]}')
