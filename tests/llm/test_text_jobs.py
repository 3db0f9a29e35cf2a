"""Each text job against a plain version of its rule, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyjoin.llm import bpe, line_dedup, main_text, mixing, quality, repeated_passages, simhash, tool_calls, topk, weighted_fingerprint
from skyjoin.operators.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_lines string, size string"


def lower_ascii(text):
    return text.encode().lower().decode()


def make_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, texts = prose(30), [prose(rng.randint(1, 120)) for _ in range(30)]
    texts += [f"{prose(20)} {passage} {prose(9)}" for _ in range(8)]
    texts += [f"{prose(5)}\n  Shared LINE \n{prose(7)}" for _ in range(12)]
    texts += [texts[0], texts[3], texts[3], texts[5] + " end", "", " \n\t", "ÀÉ straße 漢字 " * 20, prose(6000), None, None]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, text, [None, "a", "b", "c"][i % 7 % 4], "x", "y") for i, text in enumerate(make_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_passages(docs, rows, empty):
    found = by_id(repeated_passages.repeated_passages(docs), "n_bytes", "spans", "kept")
    seen = set()
    for i, text, *_ in rows:
        body = (text or "").encode()
        own = {body[at: at + 50] for at in range(len(body) - 49)}
        gone = {b for at in range(len(body) - 49) if body[at: at + 50] in seen for b in range(at, at + 50)}
        seen |= own
        assert found[i][0] == len(body)
        assert {b for s in found[i][1] for b in range(s.start, s.end)} == gone
        assert bytes(found[i][2]) == bytes(c for b, c in enumerate(body) if b not in gone)
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_anchors_of_repeated_passages_travel_in_few_bytes():
    rng = np.random.default_rng(5)
    batch = pa.RecordBatch.from_pydict({"chunk": [0] * 100, "doc_id": list(range(100)), "text": [rng.bytes(20_000) for _ in range(100)]})
    chunk = pa.Table.from_batches(repeated_passages._packed_rows(iter([batch])))
    steps = repeated_passages._Steps(50, 4)
    sent = steps.anchors(chunk)["keys"].to_pylist()
    keys = [repeated_passages._unpacked_keys(k) for k in sent]
    assert all((np.diff(k) > 0).all() for k in keys)
    anchors = sum(map(len, keys))
    assert anchors > 2_000_000 / 20 and sum(map(len, sent)) < 4.5 * anchors


def test_simhash_groups(docs, rows, empty):
    found = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    prints = {}
    for i, text, *_ in rows:
        words = WORD.findall(lower_ascii(text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[a: a + 4]), 42) for a in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i][0] % 2 ** 64 == prints[i]
    low = {i: i for i in prints}
    for _ in prints:
        low = {i: min(low[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: x[1] for i, x in found.items()} == low
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(low.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_one_document_of_a_group_stays_without_ids_too(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(3000))
    rows = [(None, text("a")), (None, text("a") + " end"), (7, text("b")), (None, text("b") + " end"), (None, text("b")), (3, text("c")), (3, text("c")), (3, text("d")),
            (5, text("e")), (5, text("e") + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len({r.fingerprint for r in simhash.near_duplicates(docs, distance=0).collect()}) > 5  # some near copies have their own fingerprint
    kept = [(r.doc_id, r.text[0]) for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=lambda x: x[1]) == [(None, "a"), (7, "b"), (3, "c"), (3, "d"), (5, "e")]


def test_links_connect_values_within_the_distance(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(50)}
    for v in list(values)[:20]:
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 4, 5)}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    roots = {r.node: r.root for r in components(edges).collect()}
    for a in signed:
        for b in signed:
            if a != b and ((a ^ b) % 2 ** 64).bit_count() <= 4:
                assert roots[a] == roots[b]


def test_components_of_a_long_chain(spark):
    found = components(spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))).collect()
    assert len(found) == 201 and {r.root for r in found} == {0}


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines(docs, rows, empty, keep_first):
    left = line_dedup.drop_common_lines(docs, keep_first=keep_first)
    found, key = by_id(left, "text", "n_lines", "n_dropped"), lambda line: lower_ascii(line.strip(" \t\n\r\x0b\x0c"))
    times, first = Counter(), {}
    for i, text, *_ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            times[k] += 1
            first.setdefault(k, i)
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (key(x) and times[key(x)] >= 10) or keep_first and first[key(x)] == i]
        assert found[i] == (text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_likeness_estimates_generalised_jaccard(docs, rows, empty):
    found = by_id(weighted_fingerprint.compare_with_edits(docs), "n_chars", "edited_sha256", "fingerprint", "near_edited", "near_next")
    bag = lambda t: Counter(tuple(w[i: i + 5]) for w in [WORD.findall(t)] for i in range(max(1, len(w) - 4)))
    errors = []
    for at, (i, text, *_) in enumerate(rows):
        text, after = text or "", rows[(at + 1) % len(rows)][1] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert found[i][:2] == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors.append(found[i][3] - (bag(text) & bag(edited)).total() / (bag(text) | bag(edited)).total())
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.15
    assert found[0][2] == found[50][2] and found[3][2] == found[51][2] == found[52][2] and found[51][4] == 1
    assert weighted_fingerprint.compare_with_edits(empty).count() == 0


def test_likeness_counts_how_often_a_phrase_is_repeated(spark):
    tail = lambda i: " ".join(f"w{i}x{j}" for j in range(200))
    texts = ["one two three four five " * (1000 if i % 4 < 2 else 400) + tail(i) for i in range(40)]
    found = by_id(weighted_fingerprint.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "near_next")
    bags = [Counter(tuple(w[i: i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    for even in (0, 1):  # pairs with equal and with different numbers of repeats
        pairs = [(i, bags[i], bags[(i + 1) % 40]) for i in range(even, 40, 2)]
        assert abs(np.mean([found[i][0] - (a & b).total() / (a | b).total() for i, a, b in pairs])) < 0.05


def test_every_row_is_followed_by_the_next_one(spark):
    ids = F.when(F.col("id") < 4000, F.col("id")).when(F.col("id") == 4000, F.lit(1 << 60))  # one far-off id, then null ids
    rows = weighted_fingerprint.followers(spark.range(8000).select(ids.alias("doc_id"), F.xxhash64("id").alias("k1"), F.lit(0).alias("k2"))).collect()
    order = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.k1))
    assert len(rows) == 8000 and all(a.n1 == b.k1 for a, b in zip(order, order[1:] + order[:1]))


def test_quality_learns_what_marks_bad_texts(spark, empty):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["house", "river", "walks", "green", "over", "and"]) + rng.choice("stuv") for _ in range(rng.randint(5, 90)))
    texts = [good() if i % 3 else re.sub(r"(\w+)", r"\1%%", good()) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(300, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5, None)], "doc_id long, quality int")
    scores = [r for r in quality.score_documents(docs, labels).collect() if r.doc_id is not None and r.doc_id < 300]
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in scores if r.held_out]) > 0.95
    assert quality.score_documents(docs, labels.limit(0)).where("score = 0.5").count() == 302
    assert quality.score_documents(empty, labels).count() == 0


def test_mix_spends_each_budget_exactly(docs, rows, empty):
    found = mixing.mix(docs.drop("size"), mixing.word_count()).collect()
    assert {r.doc_id: r.size for r in found} == {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert {s: int(t) for s, t in target.items()} == dict(taken)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in found)) < 1e-6
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == taken.total()
    assert mixing.mix(empty, mixing.word_count()).count() == 0


def test_mix_spends_budgets_exactly_without_ids(spark):
    rng = random.Random(7)
    rows = [(i if i % 2 else None, " ".join("ab"[i % 2] * 3 for _ in range(rng.choice([4, 4, 9]))), "xyz"[i % 3], i) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken long")
    targets = {r.source: int(r.target) for r in mixing.mix(docs, mixing.word_count()).select("source", "target").distinct().collect()}
    words = Counter()
    for r in mixing.mixed_documents(docs).collect():
        words[r.source] += len(WORD.findall(r.text))
    assert dict(words) == targets


def test_columns_named_like_internal_ones_are_kept(spark, docs):
    names = ["row", "doc", "size", "taken", "epoch", "words", "cut", "text_hash", "kept_id", "kept_hash", "drop_all", "drop_later", "drop_id", "cleaned",
             "key", "host", "mix_id", "n", "range", "target"]
    wide = docs.drop("n_lines", "size").withColumns({n: F.lit(n) for n in names})
    for changed in (mixing.mixed_documents(wide), simhash.keep_one_per_group(wide), line_dedup.drop_common_lines(wide).drop("n_lines", "n_dropped")):
        assert changed.columns == wide.columns
        assert changed.select(*names).distinct().collect() == [tuple(names)]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


def test_tokens_equal_the_library(docs, rows, empty, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    found = by_id(bpe.encode_documents(docs, tokenizer_path), "token_ids", "decoded")
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert bpe.encode_documents(empty, tokenizer_path).count() == 0


def test_unsplit_text_is_joined_exactly(tokenizer_path):
    rng, encoder = random.Random(3), bpe.TextEncoder(tokenizer_path, unsplit_chars=24)
    parts = ["the", "world", "'s", "'re", "!!!", "123", "é", "漢字", "😀", "<|endoftext|>", "tion", "'", "İ", "́"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(20, 200)))
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_top_k_is_exact_with_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(160, 6)).astype(np.float32)
    vectors[20:60] = vectors[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1100, [float("nan")] * 6), (None, [1.0] * 6), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    whole = np.floor(vectors.astype(np.float64) * 256).astype(int)
    expected = []
    for q in range(0, 160, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(160), -scores)) if i != q][:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    found = topk.top_k(df, F.col("vec_id") % 50 == 0, block_queries=2)
    assert sorted(map(tuple, found.collect())) == expected
    assert topk.top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert topk.top_k(df.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).count() == 2


def test_main_text_without_template_and_side_elements(spark):
    page = lambda n: (f"<html><head><title>t</title></head><body class='with-sidebar'><nav><a>Menu {n}</a></nav><div>Call us now</div>"
                      f"<div><p>Story&nbsp;{n} &amp; <b>mo</b>re<p>Second  part</div><div class=comments>Nice {n}</div><footer>f{n}</footer>")
    rows = [(i, f"http://h.example/{i}", page(i)) for i in range(12)] + [(90, "http://one.example", page(90)), (91, None, None), (92, "x", "")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    texts = {r.page_id: r.main_text for r in found.collect()}
    # The call is the same on all pages of the host; the second part stands among paragraphs that vary.
    assert texts[4] == "Story 4 & more Second part" and texts[90] == "Call us now Story 90 & more Second part"
    assert texts[91] == texts[92] == ""
    assert main_text.main_text("<div>x</div><article><h1>A</h1>b<br>c<script>'</p>'</script></article>") == "A b c"


def test_template_is_what_most_pages_of_a_host_share(spark):
    page = lambda n: f"<body class='p{n} topic{'abc'[n % 3]}'><div>Home News</div><div><p>Story {n}<p>Part {n}</div><div>All rights reserved</div>"
    # One host with a stub and another layout, one with three pages of which two are copies, one with copies only.
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(12)] + [(20, "http://a.example/stub", "<p>Moved"), (21, "http://a.example/old", "<table><td>Old story")]
    rows += [(30 + i, f"http://b.example/{i}", page(i // 2)) for i in range(3)] + [(40 + i, f"http://c.example/{i}", page(7)) for i in range(2)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    texts = {r.page_id: r.main_text for r in found.collect()}
    assert all(texts[i] == f"Story {i} Part {i}" for i in range(12)) and (texts[20], texts[21]) == ("Moved", "Old story")
    assert [texts[30 + i] for i in range(3)] == ["Story 0 Part 0", "Story 0 Part 0", "Story 1 Part 1"]
    assert texts[40] == texts[41] == "Home News Story 7 Part 7 All rights reserved"


@pytest.mark.parametrize("page, text", [
    ("<article class='post tag-search'>Story</article>", "Story"),
    ("<article class='post comments-open'>Story</article><div class='comments'><article>Nice one, I read it all</article></div>", "Story"),
    ("<article class=related>Story</article>", "Story"),
    ("<div class='content has-sidebar'><p>Story</div><div class='box sidebar'>Tips</div>", "Story"),
    ("<div>Top</div><div class=search><p>A long story<p>and its end</div>", "Top A long story and its end"),
    ("<div class=search><main>Story</main>Find more pages here</div>", "Story"),
    ("<article><h1>Title</h1><div class=notice>A long story</div></article>", "Title A long story"),
])
def test_names_never_drop_the_article(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<nav>Home</nav><div class=ad>Buy now</div>", ""),
    ("<div class='cookie-notice'>We use cookies</div>", ""),
    ("<article><p>A story<span class='ad'>Buy <span>it</span> now</span> goes on<a class=share>Share</a></article>", "A story goes on"),
    ("<article><p>One<span class=ad>Buy<p>Two</article>", "One Two"),
    ("<p>1 < 2 & 3 > 2<p title='a>b'>x", "1 < 2 & 3 > 2 x"),
])
def test_side_elements_leave_no_text(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("part", ["a <bcd ", "<", "<a '>\" ", "<!-- ", "</", "<div>x", "<p>x</div>", "<script>", "<b x=\">\" "])
def test_broken_pages_take_linear_time(part):
    started = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20


def test_unlabelled_menus_go_and_repeated_articles_stay(spark):
    menu, story = "<div><div>Home</div><div>News</div></div>", lambda n: " ".join(f"word{n}x{i}" for i in range(9))
    rows = [(i, f"http://a.example/{i}", f"{menu}<div><h1>{story(i)}</h1><p>{story(-i)}</div><div>Imprint</div>") for i in range(400)]
    # Two of the three pages of a host have the same first lines in their articles.
    rows += [(500 + i, f"http://b.example/{i}", f"{menu}<article><h1>Same</h1><p>{story(i // 2)}<p>{i}</article>") for i in range(3)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8)
    clashing = ["host", "template", "reference", "page", "main_text", "tree", "n"]
    found = main_text.extract_main_text(df.withColumns({c: F.lit(c) for c in clashing}))
    assert sorted(found.columns) == sorted(["page_id", "url", "html", *clashing])
    texts = {r.page_id: r.main_text for r in found.where("host = 'host' and template = 'template' and page = 'page'").collect()}
    assert all(texts[i] == f"{story(i)} {story(-i)}" for i in range(400))
    assert [texts[500 + i] for i in range(3)] == [f"Same {story(i // 2)} {i}" for i in range(3)]


def test_articles_without_a_name_are_found_where_their_host_has_them(spark):
    named = lambda n: f"<body><div>Tip {n}</div><article><h1>Title {n}</h1><p>A long story {n}</article><div>Read {n} more</div>"
    rows = [(i, f"http://a.example/{i}", named(i)) for i in range(6)]
    rows += [(i, f"http://a.example/{i}", page) for i, page in [
        (10, "<body><div>Tip 10</div><div><h1>Title 10</h1><p>A long story 10</div><div>Read 10 more</div>"),
        (11, "<body><div><h1>Title 11</h1><p>A long story 11</div>"),
        (12, "<body><p>Another layout<table><td>with its story</table>"),
        (13, "<body><div>Tip 13</div><section><article>One</article><article>Two</article></section>"),
        (14, "<body><div>A story that begins here</div><div>goes on</div><div>and ends</div><div>.</div>"),
    ]]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    texts = {r.page_id: r.main_text for r in found.collect()}
    assert all(texts[i] == f"Title {i} A long story {i}" for i in (*range(6), 10, 11))
    assert texts[12] == "Another layout with its story" and texts[13] == "One Two"
    assert texts[14] == "A story that begins here goes on and ends ."


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [(1, "c", "f", '{"b":1, "a":"x"}', "b"), (1, "b", "f", '{"a":3}', "a"), (1, "b", "f", '{"a":3}', "a"), (1, "a", "g", "[1]", None),
             (1, "x", "f", '{"a":"q","z":1}', "y"), (1, "y", "f", "{}", "x"), (None, "a", "f", "{}", None)]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "c", 'r"1'), (1, "q", "z"), (1, "b", None)], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("f", "a", "string", True), ("f", "b", "integer", False)], "name string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.step for k, r in found.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None, "q": None}
    assert found["c"].json == '{"arguments":{"a":"x","b":1},"id":"c","name":"f","result":"r\\"1"}' and found["c"].faults == []
    assert found["b"].faults == ["not string: a"] and found["y"].faults == ["no result", "builds on itself", "missing: a"]
    assert found["a"].faults == ["no result", "unknown tool", "arguments are not an object"]
    assert found["q"].faults == ["result without a call"]
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0
