"""Corpus jobs against brute-force versions on small rows, odd rows included."""

import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from cardlake.llm import (block_labeller, decontamination, html_blocks, inner_product_search, language,
                          sentencepiece_codec, sharding, simhash, toxicity, url_rules)
from cardlake.llm.queries import default_model

WORDS = [f"w{i}" for i in range(2000)]


def words(draw, n):
    return draw.choices(WORDS, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with near copies, a shared passage, repeated rows, nulls and a clashing extra column."""
    draw = random.Random(4)
    shared, base = words(draw, 60), words(draw, 300)
    texts = [words(draw, draw.choice((1, 3, 20, 200))) for _ in range(60)]
    texts += [words(draw, 40) + shared + words(draw, 30) for _ in range(5)]
    texts += [base[:i * 30] + ["changed"] + base[i * 30 + 1:] for i in range(1, 8)]
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)]
    rows += [rows[0], (100, None, "x"), (101, "", None), (102, " \n", "x"), (None, "no id", "x"), (103, "Long " * 40_000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)


def test_simhash_groups_equal_brute_force(docs):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    marks = {i: int(f, 16) for i, f in got if i is not None}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[group[a]] for a in group):
            break
    assert {i: c for (i, _), c in got.items() if i is not None} == group
    assert marks[100] == marks[101] == marks[102] == 0
    assert [c for (i, _), c in got.items() if i is None] == [None]


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert set(ids) == {r.component_id for r in simhash.near_duplicates(docs).collect()}


def test_documents_without_an_id_of_their_own_stay(spark):
    draw = random.Random(9)
    a, b, c, d = (" ".join(words(draw, 80)) for _ in range(4))
    rows = [(None, a), (None, b), (7, c), (7, d), (7, d), (8, c), (None, d)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, a), (0, b), (7, c), (7, d)])


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "été", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.keep_known_languages(docs).collect()} == {1, 4}


@pytest.mark.parametrize("block_chars", [20_000_000, 200])
def test_benchmark_hits_equal_brute_force(spark, block_chars):
    draw = random.Random(8)
    items = [(str(i), " ".join(words(draw, draw.choice((1, 4, 9, 10, 25))))) for i in range(30)] + [("e", ""), ("n", None), (None, "w1 w2")]
    rows = [(i, " ".join(words(draw, 30)) + "  " + draw.choice(items)[1].__str__().upper() + " - " + " ".join(words(draw, 20))) for i in range(60)] + [(60, None), (61, "")]
    docs, tests = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for item, text in items:
        w = split(text)
        for a in range(max(1, len(w) - 9) if w and item else 0):
            windows.setdefault(tuple(w[a:a + 10]), set()).add(item)
    expected = {}
    for i, text in rows:
        w, hit, found = split(text), set(), set()
        for size in range(1, 11):
            for a in range(len(w) - size + 1):
                if (own := tuple(w[a:a + size])) in windows:
                    hit |= set(range(a, a + size))
                    found |= windows[own]
        expected[i] = (len(w), sorted(hit), sorted(found))
    for r in decontamination.mark_benchmark_passages(docs, tests, "m", block_chars=block_chars).collect():
        hit = [k for a, b in zip(r.m.spans[::2], r.m.spans[1::2]) for k in range(a, b)]
        assert (r.m.n_words, hit, r.m["items"]) == expected[r.doc_id]


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.standard_normal(8) * rng.choice([0.1, 1, 30])).tolist()) for i in range(400)]
    rows += [(500, rows[0][1]), (600, None), (700, [float("nan")] * 8), (800, [1.0, None] * 4), (900, []), (1000, [1.0, 2.0])]
    got = inner_product_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), seed_rows=20).collect()
    known = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows[:401]}
    for query in (0, 100, 200, 300, 500):
        best = sorted(((-int(v @ known[query]), i) for i, v in known.items() if i != query))[:10]
        assert [(r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert {r.query_id for r in got} == {0, 100, 200, 300, 500}


def test_shards_are_even_and_numbered_without_gaps(docs, tmp_path):
    rows = sharding.shard_documents(docs.filter("doc_id <> 103"), shards=4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 20 and len(rows) == docs.count() - 2
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    old = [s % 4 for s in range(64)]
    new = sharding.edit_map(old, [1] * 64, 5)
    assert all(b == 4 for a, b in zip(old, new) if a != b) and new.count(4) == 12


def test_pieces_equal_the_models_own_encoder():
    import sentencepiece
    own = sentencepiece.SentencePieceProcessor(model_file=default_model())
    with open(default_model(), "rb") as file:
        vocab = sentencepiece_codec.Vocabulary(file.read())
    draw = random.Random(3)
    texts = ["", None, " ", "  two  spaces ", "a\n\tb", "日本語 🎉", "x" * 2000, "the" * 200]
    texts += ["".join(draw.choice("abcdehnost  é\n.日") for _ in range(draw.choice((5, 60, 700)))) for _ in range(150)]
    for text, ids in zip(texts, sentencepiece_codec.encode_texts(texts, vocab, most_chars=5000)):
        assert ids.tolist() == (own.encode(text) if text else [])
        assert sentencepiece_codec.decode_ids(ids, vocab) == (text or "")


def test_url_verdicts(spark):
    cases = {"http://A.Example.com/de/1?x": ("a.example.com", "/de/1", "example.com/de/", "block"), "https://x.net/": ("x.net", "/", "net/", "block"),
             "https://m.example.net/en/5#t": ("m.example.net", "/en/5", "example.net/en/", "allow"), "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
             "http://b.org/en/": ("b.org", "/en/", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "x://internet/": ("internet", "/", None, "allow"), "http://y.net?a://b": ("y.net", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert [got[i][:3] for i in range(len(cases))] == [c[:3] for c in cases.values()]
    assert [got[i][3] for i in range(4)] == [c[3] for c in list(cases.values())[:4]]


def test_unwanted_words_count_anywhere_in_a_url(spark):
    # made up for the test
    urls = ["http://www.cheap-pills.com/", "http://casino-win.shop.example.com/", "http://a.org/en/casino-bonus/", "http://pills.example.org/x",
            "http://b.org/net/", "http://" + ".".join(f"s{i}" for i in range(40)) + ".org/" + "/".join(f"p{i}" for i in range(40))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages).collect()}
    assert [got[i] for i in range(6)] == ["block"] * 4 + ["allow"] * 2


def test_block_labels_on_unseen_layouts():
    draw = random.Random(1)
    made = []
    for k in range(900):
        blocks = html_blocks.blocks_of(block_labeller.training_page(WORDS, draw))
        labels = np.array([b.text.startswith(block_labeller.MARK) for b in blocks], np.float32)
        for b in blocks:
            b.text = b.text.removeprefix(block_labeller.MARK) or "."
        made.append((block_labeller.features(blocks), labels))
    weights = block_labeller.train(made[:700])
    right = [(block_labeller.probabilities([x], weights)[0] >= 0.5) == y for x, y in made[700:]]
    assert np.concatenate(right).mean() > 0.97
    assert list(block_labeller._texts([None, "", "<p"], weights))[:2] == ["", ""]


def test_toxicity_and_language_on_held_out_rows(spark):
    draw = random.Random(6)
    signs = {"aa": "abcde", "bb": "vwxyz"}
    rows, labels = [], []
    for i in range(1500):
        lang = draw.choice(("aa", "bb"))
        text = ["".join(draw.choices(signs[lang], k=draw.randint(2, 7))) for _ in range(60)]
        toxic = draw.random() < 0.2
        if toxic:  # "grumble" and "snarl" stand for toxic words here
            text[draw.randrange(50)], text[draw.randrange(50, 60)] = "grumble", "snarl"
        rows.append((i, " ".join(text), lang))
        if i % 2:
            labels.append((i, int(toxic)))
    rows += [(2000, None, "aa"), (2001, "12 34", "bb"), (2002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_languages(docs).toPandas().set_index("doc_id")
    assert all(found.lang_pred[i] == lang for i, _, lang in rows[:1500]) and set(found.lang_pred[1500:]) == {"und"}
    assert all(found.held_out[i] == (zlib.crc32(str(i).encode()) % 3 == 1) for i in found.index)
    scores = toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).toPandas()
    truth = pd.Series({i: "grumble" in (t or "") for i, t, _ in rows})
    assert len(scores) == len(rows) and ((scores.set_index("doc_id").predicted == 1) == truth).mean() > 0.97
