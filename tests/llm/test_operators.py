"""The corpus operators against plain statements of their results.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incident_analytics.llm import (components, decontamination, extraction, fm_index, jobs,
                                    licenses, near_duplicates, packing, quality_model,
                                    quality_rules, range_coder, texts, token_files, tokens,
                                    toxicity, url_filter)
from incident_analytics.llm.suffix_automaton import SuffixAutomaton
from incident_analytics.llm.texts import plain_words

WORDS = [f"{a}{b}" for a in "bcdfghklmn" for b in ("an", "or", "ti", "el", "us", "ake")]
# A column that has the name of a result, to show that names can't clash.
SCHEMA = "doc_id bigint, text string, result string, n_words string"


def passage(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=count)


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], schema)


ODD = [None, "", "  \n ", "one", "é ü\u00a0x", "a b c d e", "long " * 30_000]


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    text = rng.integers(1, 4, 300)
    patterns = np.array([[0, 1, 2], [3, 3, 3], [0, 0, 1], [1, 2, 9], [2, 1, 3]])
    index = fm_index.FMIndex(text, sample=5)
    low, high = index.search(patterns)
    for row, a, b in zip(patterns, low, high):
        wanted = [x for x in row if x]
        brute = [i for i in range(len(text)) if list(text[i:i + len(wanted)]) == wanted]
        assert sorted(index.locate(np.arange(a, b))) == brute


def brute_hits(text, items, window=10):
    split = lambda x: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), x or ""))
    words, hit, found = split(text), set(), set()
    for name, value in items:
        own = split(value)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(name))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1, 10 ** 6])
def test_benchmark_spans_match_brute_force(spark, block_words):
    items = [(1, " ".join(passage(1, 25))), (2, "Short item"), (3, None), (4, "...")]
    texts = ODD + [" ".join(passage(9, 30) + passage(1, 25)[5:20] + passage(8, 9)).upper(),
                   "a short, item; short item", " ".join(passage(1, 25) * 2)]
    found = decontamination.benchmark_spans(
        table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"),
        block_words=block_words).collect()
    for row in found:
        count, hit, names = brute_hits(row["record"]["text"], items)
        words = [i for s in row["spans"] for i in range(s["start"], s["stop"])]
        assert (row["n_words"], words, row["items"]) == (count, hit, names)
    assert len(found) == len(texts)


def test_suffix_automaton_matches_brute_force():
    rng = random.Random(2)
    texts = [[rng.choice("abc") for _ in range(12)] for _ in range(4)]
    parts = {tuple(t[i:j]) for t in texts for i in range(12) for j in range(i + 1, 13)}
    stream = [rng.choice("abcd") for _ in range(200)]
    for end, (_, length) in enumerate(SuffixAutomaton(texts).statistics(stream), 1):
        assert length == max(n for n in range(13) if n == 0 or tuple(stream[end - n:end]) in parts
                             and n <= end)


def test_licences(spark):
    notice = licenses.TEMPLATES["isc"].replace("any purpose", "each purpose")
    texts = ODD + ["Under the MIT-License. MIT license!", "general public licence", notice]
    rows = licenses.scan_licenses(table(spark, texts)).select("record.doc_id", "result.*").collect()
    found = {r["doc_id"]: r for r in rows}
    assert [p["start"] for p in found[7]["phrases"]] == [2, 4]
    assert found[8]["phrases"] == [] and found[8]["score"] == 0
    assert [s["label"] for s in found[9]["spans"]] == ["isc"]
    assert found[0]["n_words"] == 0 and len(found) == len(texts)


@pytest.mark.parametrize("label", ["mit", "bsd", "isc"])
def test_a_warranty_alone_names_its_licence(label):
    matcher = licenses.LicenseMatcher(licenses.TEMPLATES, licenses.PHRASES)
    words = plain_words(licenses.TEMPLATES[label].split("\n\n")[-1].encode())
    spans = matcher.find([b"x", *words, b"y"])[1]
    assert [(s["label"], s["start"], s["stop"]) for s in spans] == [(label, 1, len(words) + 1)]


def brute_rules(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    seen, repeated = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            repeated |= {i + k for i in places for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_rules_match_brute_force(spark):
    line = " ".join(passage(4, 11))
    texts = ODD + ["\n".join([line, "x", "", line, line + " "]), "# $ x " * 9, line]
    ledger = quality_rules.rule_ledger(table(spark, texts))
    for row in ledger.collect():
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == brute_rules(row["record"]["text"])
    kept = quality_rules.good_documents(table(spark, texts + [" ".join(passage(5, 60))]))
    assert kept.columns == ["doc_id", "text", "result", "n_words"]
    assert [r["doc_id"] for r in kept.collect()] == [len(texts)]
    few = {r["rule"]: r for r in quality_rules.rule_ablation(ledger).collect()}["few_words"]
    assert few["failed"] == ledger.where("n_words < 20").count()


def brute_groups(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
                    if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if both and 100 * both >= 75 * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(len(s), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
            for i, s in enumerate(sets)]


def test_near_duplicates_match_brute_force(spark):
    base, texts = passage(1, 120), list(ODD)
    for i in range(40):
        words = list(base)
        for at in random.Random(i).sample(range(120), i % 5):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    texts += [" ".join(passage(50 + i, 30) + base[:60]) for i in range(12)] + ["one", "ONE"]
    rows = list(enumerate(texts))
    found = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    wanted = brute_groups(rows)
    assert {r["record"]["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: wanted[i] for i, _ in rows}
    left = near_duplicates.one_of_each_group(table(spark, texts + [texts[-1]]))
    assert left.count() == len({w[1] for w in wanted})


def test_copies_form_one_group(spark):
    # "plumless" and "buckeroo" have the same CRC-32.
    base = passage(2, 300)
    texts = ["a b c d plumless", "a b c d buckeroo"] + [" ".join(base)] * 30
    for i in range(60):
        words = list(base)
        for at in random.Random(i).sample(range(300), 1 + i % 14):
            words[at] = f"new{i % 20}"
        texts += [" ".join(words)] * (1 + i % 3)
    rows = list(enumerate(texts))
    wanted = brute_groups(rows)
    found = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["record"]["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: wanted[i] for i, _ in rows}
    left = near_duplicates.one_of_each_group(table(spark, texts))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({w[1] for w in wanted})


def test_nodes_with_one_prefix_are_compared(spark, monkeypatch):
    levels = np.zeros(1 << near_duplicates.COUNTER_BITS, np.uint16)
    monkeypatch.setattr(near_duplicates, "_shingle_levels", lambda docs, text: levels)
    order = lambda text: near_duplicates.shingle_set(text.encode())
    base = passage(3, 200)
    texts, prefixes = [], set()
    for i in range(200):
        text = " ".join(base[:i] + [f"other{i}"] + base[i + 1:])
        texts.append(text)
        prefixes.add(near_duplicates._prefix(order(text), levels).tobytes())
    assert len(prefixes) < len(texts)
    found = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["component_id"] for r in found} == {0}


def test_tasks_hold_few_long_rows(spark, monkeypatch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual, seen = spark.conf.get(name), []
    for module in (near_duplicates, toxicity, packing):
        write = module.write_table
        monkeypatch.setattr(module, "write_table", lambda df, path, write=write: (
            seen.append((path.split("/")[-1].split("-")[0], int(spark.conf.get(name)))),
            write(df, path))[1])
    docs = table(spark, [" ".join(passage(4, 50))] * 2 + [" ".join(passage(5, 50))])
    labels = spark.createDataFrame([(0, 1), (2, 0)], "doc_id bigint, toxic int")
    near_duplicates.one_of_each_group(docs)
    toxicity.clean_documents(docs, toxicity.fit_examples(docs, labels))
    packing.pack_documents(docs, jobs.tokenizer_path())
    rows = dict(seen)
    assert max(rows[x] for x in ("shingles", "prefixes", "clean", "pieces")) <= 2048
    assert spark.conf.get(name) == usual


def test_links_of_one_round_are_joined_once(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(near_duplicates, "connected_components", lambda links: (
        joined.append(links), components.connected_components(links))[1])
    base = passage(6, 100)
    texts = [" ".join(base), " ".join(base + ["more"]), " ".join(passage(7, 100))]
    found = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["record"]["doc_id"]: r["component_id"] for r in found} == {0: 0, 1: 0, 2: 2}
    assert len(joined) == 1


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 12)] + [(20, 21), (21, 20), (5, 5)]
    found = components.connected_components(spark.createDataFrame(chain, "a bigint, b bigint"))
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **{i: 1 for i in range(1, 13)}, 20: 20, 21: 20}


@pytest.mark.parametrize("top", [1, 3, 2 ** 32 - 1])
def test_range_coder_round_trip(top):
    for count in (0, 1, 17, 700):
        ids = np.random.default_rng(count).integers(0, top, count, dtype=np.uint64).astype("<u4")
        group = range_coder.encode(ids, 64)
        assert (range_coder.decode(group) == ids).all()
    group.checksums = b"\0" * len(group.checksums)
    with pytest.raises(ValueError):
        range_coder.decode(group)


def tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_path())


def test_token_encoder_equals_the_tokenizer():
    parts = ["don't", "we'll", "'s", "été", "naïve×2", "a²", "Straße", "x_", "_y", ",", "...", "12",
             "中文", "e\u0301", "word", "word,", "word.\")", "\n", "\t", "", " ", "\u00a0"]
    chosen = random.Random(5)
    texts = ["".join(chosen.choice(parts) + chosen.choice(["", " "]) for _ in range(30))
             for _ in range(600)]
    found = tokens.TokenEncoder(jobs.tokenizer_path()).encode(texts)
    expected = tokenizer().encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in found] == [x.ids for x in expected]


def test_token_encoder_forgets_pieces_and_stays_right(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 300)
    monkeypatch.setattr(tokens, "GROUP", 2)
    texts = [" ".join(["again, and", "naïve!", *(f"w{chr(97 + i % 26)}{'xyz'[i % 3] * (i // 9)}"
                                                 for i in range(n, n + 90))]) for n in range(0, 900, 30)]
    encoder = tokens.TokenEncoder(jobs.tokenizer_path())
    plain = Tokenizer.from_file(jobs.tokenizer_path())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert encoder.older and len(encoder.known) + len(encoder.older) < 1000


def test_token_files_round_trip(spark, scratch):
    texts = ODD + ["a  b", " x\n y \n z", "it's <|endoftext|> 12", " ".join(passage(3, 50))]
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(table(spark, texts).repartition(3), path, jobs.tokenizer_path())
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("key").collect():
        ids = tokenizer().encode(texts[row["key"]] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_packing_places_every_token_once(spark):
    texts = ODD + [" ".join(passage(i, 5 + 7 * i)) for i in range(60)]
    rows = packing.pack_documents(table(spark, texts), jobs.tokenizer_path(), 256).collect()
    bins, pieces = {}, {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["record"]["doc_id"], []).append((r["piece"], r["start"], r["length"]))
    for parts in list(bins.values()) + [[p[1:] for p in sorted(x)] for x in pieces.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    assert all(sum(n for _, n in parts) <= 256 for parts in bins.values())
    lengths = np.array([r["length"] for r in rows])
    assert len(bins) <= packing.lower_bound(lengths, 256) + 1 and len(pieces) == len(texts)


def test_quality_and_toxicity_scores(spark):
    # "vilething" stands for an insult; lines of signs stand for junk.
    good = [" ".join(passage(i, 80)) for i in range(60)]
    junk = ["\n".join(["### $$$ " + " ".join(passage(900 + i, 6))] * 9) for i in range(60)]
    toxic = [" ".join(passage(300 + i, 40) + ["vilething"] + passage(500 + i, 30))
             for i in range(60)]
    docs = table(spark, good + junk + toxic + ODD)
    labels = spark.createDataFrame(
        [(i, int(not 60 <= i < 120), int(120 <= i < 180)) for i in range(180) if i % 3]
        + [(None, 1, 1), (999, 0, 1)], "doc_id bigint, quality int, toxic int")
    scores = {r[0]: r[1] for r in quality_model.score_quality(docs, labels).select(
        "record.doc_id", "score").collect()}
    assert all((scores[i] >= 0.5) == (not 60 <= i < 120) for i in range(180))
    index = toxicity.fit_examples(docs, labels)
    scores = {r[0]: r[1] for r in toxicity.score_toxicity(docs, index).select(
        "record.doc_id", "result.score").collect()}
    assert all((scores[i] >= 0.5) == (120 <= i < 180) for i in range(180))
    assert len(scores) == 180 + len(ODD) and all(0 <= s <= 1 for s in scores.values())


def test_common_word_counts_in_texts_of_any_length():
    place = quality_model.STATISTICS.index("common_word")
    for size in (10, 200, 201, 5000):
        text = " ".join(["again"] * (size // 2) + [f"w{i}" for i in range(size - size // 2)])
        assert quality_model.statistics(text.encode())[place] == 0.5 * (size // 2 * 2) / size


def test_toxicity_with_more_labels_than_examples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 20)
    # Words like "slur7x3" stand for insults; each toxic text has its own.
    clean = [" ".join(passage(i, 40)) for i in range(100)]
    toxic = [" ".join(f"slur{i}x{n}" for n in range(10)) for i in range(20)]
    docs = table(spark, clean + toxic + ["", toxic[3], clean[5] + " slur3x1"])
    labels = spark.createDataFrame([(i, int(i >= 100)) for i in range(120)],
                                   "doc_id bigint, toxic int")
    index = toxicity.fit_examples(docs, labels)
    found = {r[0]: r[1] for r in toxicity.score_toxicity(docs, index).select(
        "record.doc_id", "result").collect()}
    assert found[120]["score"] == pytest.approx(21 / 122)
    assert found[121]["score"] >= 0.5 and found[121]["evidence"] == ["103"]
    assert found[122]["score"] < 0.3 and len(index.labels) == 40


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    table = rng.random((300, 30)) * (rng.random((300, 30)) < np.linspace(0.005, 0.4, 30))
    table[np.arange(300), rng.integers(0, 30, 300)] += 0.5
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    table[7] = table[8]
    owner, terms = np.nonzero(table)
    ends = np.searchsorted(owner, np.arange(301))
    index = toxicity.ExampleIndex(np.arange(30), np.ones(30), ends, terms, table[owner, terms],
                                  [0] * 300, list(range(300)), 0.5)
    for query in table[:20]:
        found = index.nearest((np.flatnonzero(query), query[query > 0]), 5)
        assert [s for s, _ in found] == pytest.approx(np.sort(table @ query)[:-6:-1])


def test_annotating_holds_few_texts_at_once(spark, monkeypatch):
    def lengths(found):
        assert len(found) <= 7
        return texts.struct_array(size=pa.array([len(x) for x in found], pa.int64()))

    monkeypatch.setattr(texts, "HELD", 7)
    docs = table(spark, ["x" * i for i in range(40)] + [None]).coalesce(1)
    for keep in (None, ["doc_id"]):
        rows = texts.annotate(docs, "text", lengths, "struct<size:bigint>", keep).select(
            "record.doc_id", "result.size").collect()
        assert sorted(map(tuple, rows)) == [(i, i) for i in range(40)] + [(40, 0)]


def test_an_index_holds_each_value_once():
    rng = np.random.default_rng(2)
    owner, terms = np.nonzero(rng.random((2000, 1000)) < 0.04)
    values = rng.random(len(terms)).astype(np.float32)
    index = toxicity.ExampleIndex(
        np.arange(1000), np.ones(1000), np.searchsorted(owner, np.arange(2001)),
        terms.astype(np.int32), values, [0] * 2000, list(range(2000)), 0.5)
    index.nearest((terms[:5], np.full(5, 0.4)), 3)
    held = sum(x.nbytes for x in vars(index).values() if isinstance(x, np.ndarray))
    assert held < 8 * len(terms)


def test_a_search_holds_few_vectors_at_once(spark, monkeypatch):
    docs = table(spark, [" ".join(passage(i, 30)) for i in range(40)])
    index = toxicity.fit_examples(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic"))
    expected = toxicity.score_toxicity(docs, index).collect()

    def search(self, vectors, k, whole=toxicity.ExampleIndex.search):
        assert len(vectors) <= 7
        return whole(self, vectors, k)

    monkeypatch.setattr(toxicity, "HELD", 7)
    monkeypatch.setattr(toxicity, "BATCH", 3)
    monkeypatch.setattr(toxicity.ExampleIndex, "search", search)
    found = toxicity.score_toxicity(docs, index)
    assert sorted(found.collect()) == sorted(expected)


def test_url_lists(spark):
    urls = [None, "no url", "http://A.Example.com/en/x?q=/de/", "https://example.com", "x://com/#a",
            "http://badexample.com/en/", "http://b.net/fr", "http://b.net/fr/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    keys = spark.createDataFrame([("com/",), ("example.com/en/",), ("net/fr/",), (None,)], "k string")
    found = {r["record"]["page_id"]: (r["host"], r["path"], r["matches"].get("own"))
             for r in url_filter.match_lists(pages, {"own": keys}).collect()}
    assert found == {0: ("", "", None), 1: ("", "", None),
                     2: ("a.example.com", "/en/x", "example.com/en/"), 3: ("example.com", "", None),
                     4: ("com", "/", "com/"), 5: ("badexample.com", "/en/", "com/"),
                     6: ("b.net", "/fr", None), 7: ("b.net", "/fr/", "net/fr/")}


def test_blocked_hosts_without_a_path(spark, scratch):
    urls = ["http://casino.example", "http://casino.example?x=1", "http://casino.example/a",
            "http://plain.example", "http://casino.com", None, "http://www.free-bets.example/",
            "http://spamassassin.example/"]
    spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string").write \
        .parquet(os.path.join(scratch, "pages.parquet"))
    found = {r["page_id"]: (r["path"], r["verdict"])
             for r in jobs.url_verdicts(spark, scratch).collect()}
    assert found == {0: ("", "block"), 1: ("", "block"), 2: ("/a", "block"), 3: ("", "allow"),
                     4: ("", "block"), 5: ("", "allow"), 6: ("/", "block"), 7: ("/", "allow")}


@pytest.mark.parametrize("inside,kept", [
    ("One<p class='advert'>Buy now</p>Two", ["One", "Two"]),
    ("One <span class=ad><span>Buy</span> now</span> two", ["One two"]),
    ("<ul><li class='promo box'>Buy<ul><li>Now</li></ul>it<li>One</ul>", ["One"]),
    ("<p class=cookie-notice>Agree<p>One<div id='site-footer'>End", ["One"]),
    ("<div class='share-price'>One</div><div data-id='menu'>Two</div>", ["One", "Two"]),
    ("<p title='class=menu'>One<h2 class=header>Two</h2>", ["One", "Two"]),
    ("<style-note>One</style-note><p-card>Two</p-card><svg class=x/> three", ["OneTwo three"]),
    ("<p title='a > b'>One</p><p title=it's>Two</p></span></td>Three", ["One", "Two", "Three"]),
    ("<script>a</scripts>b</script >One<b", ["One"]),
])
def test_markup_of_a_body(inside, kept):
    body, _, _, marked = extraction.page_blocks(f"<nav>Menu</nav><article>{inside}")
    assert marked and body == kept


@pytest.mark.parametrize("piece", ["<a ", "<a x=\"", "<!", "<p><b>", "<div></span>", "<li><div>"])
def test_broken_markup_takes_linear_time(piece):
    def seconds(count):
        start = time.process_time()
        extraction.page_blocks(piece * count)
        return time.process_time() - start

    assert seconds(100_000) < 40 * max(seconds(10_000), 0.01)


def test_extraction(spark):
    shared = " ".join(passage(1, 12))
    html = [None, "", "<html><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A&amp;B</h1>"
            "<p><b>One\n two<br>three<p>Four<form>Send</form><div class=\"comments\"><p>Hi</div>"
            "<script>var t='</p>'</script></article><footer>End",
            f"<div>{shared}</div><p>Own words here", f"<div>{shared}</div><p>Other text",
            f"<div>{shared}</div><p>Other text"]
    pages = spark.createDataFrame([(i, "http://h.org/", h, "x") for i, h in enumerate(html)],
                                  "page_id int, url string, html string, text string")
    found = {r["record"]["page_id"]: r["text"] for r in extraction.extract_text(pages).collect()}
    assert found == {0: "", 1: "", 2: "A&B\n\nOne two three\n\nFour", 3: "Own words here",
                     4: "Other text", 5: "Other text"}


def test_extraction_drops_repeated_short_blocks(spark):
    menu = "<ul><li>Start page<li>All news<li>Weather today<li>Contact us here<li>Imprint</ul>"
    html = [f"{menu}<p>Rain is near", f"<div>Now</div>{menu}<p>Sun all day", "<p>All news"]
    pages = spark.createDataFrame([(i, "http://h.org/", h) for i, h in enumerate(html)],
                                  "page_id int, url string, html string")
    found = {r["record"]["page_id"]: r["text"] for r in extraction.extract_text(pages).collect()}
    assert found == {0: "Rain is near", 1: "Now\n\nSun all day", 2: "All news"}


def test_empty_tables(spark):
    docs = table(spark, [None]).limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert not decontamination.benchmark_spans(docs, items).count()
    assert not near_duplicates.near_duplicate_groups(docs).count()
    assert not packing.pack_documents(docs, jobs.tokenizer_path()).count()
    assert not quality_model.score_quality(docs, labels).count()
    assert not toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels)).count()
    assert not quality_rules.rule_ledger(docs).where(F.col("failures") > 0).count()
    assert not licenses.scan_licenses(docs).count()
