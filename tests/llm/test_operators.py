"""Operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlift.llm import (
    byte_bpe,
    byte_language,
    decontamination,
    fingerprints,
    host_trust,
    licenses,
    main_text,
    near_duplicates,
    sharding,
    warc,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ke li mo nu".split() for b in "ra ste vil dom pek shu".split()]


def sentence(seed: int, n: int = 60) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n)]


def documents(spark, texts, **more):
    rows = [(i, t, None, "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_documents(spark):
    """Null, empty and repeated rows, one null id and a long text."""
    text = " ".join(sentence(1))
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, text), (4, "!!! ..."), (5, "word " * 30_000)]
    return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)


def test_rules_judge_urls_and_distrust_flows_back_along_links(spark):
    links = '<a class=x href="http://BAD.net/es/1">x</a>' * 2
    rows = [(1, "https://www.Example.com/en/1?q", None), (2, "http://example.com/en/", ""), (3, None, None), (4, "no host", "x"),
            (5, "http://bad.net/es/1#top", ""), (6, "http://friend.org/a", links), (7, "http://x.com", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_urls(pages, threshold=0.4).collect()}
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2] == ("example.com", "/en/", "example.com/en/", "block")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5][2:] == ("net/es/", "block")
    assert got[6] == ("friend.org", "/a", None, "block")
    assert got[7] == ("x.com", "", None, "allow")
    assert host_trust.judge_urls(pages.limit(0)).count() == 0


def test_hosts_are_judged_by_their_own_links_however_many_share_them(spark):
    bad, good = '<a href="http://bad.net/es/1">x</a>', "".join(f'<a href="http://good{i}.org/">x</a>' for i in range(9))
    rows = [("http://bad.net/es/1", "")] + [(f"http://bad.net/fr/{i}", "") for i in range(9)]
    rows += [(f"http://www.friend{i}.org/", bad) for i in range(20)] + [("http://portal.org/", bad + good)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in host_trust.judge_urls(pages).collect()}
    assert got == {i: "block" for i in range(30)} | {30: "allow"}


def test_trust_and_distrust_equal_the_solved_equations(spark):
    draw, n = random.Random(5), 12
    weights = np.array([[draw.choice([0, 0, 0, 1, 2]) * (i != j) for j in range(n)] for i in range(n)], float)
    seeds = np.array([[draw.random(), draw.random()] if i % 3 == 0 else [0, 0] for i in range(n)], float)
    links = spark.createDataFrame([(f"h{i}", f"h{j}", float(weights[i, j])) for i in range(n) for j in range(n) if weights[i, j]], "source string, target string, weight double")
    hosts = spark.createDataFrame([(f"h{i}", *map(float, seeds[i])) for i in range(n)], "host string, trusted double, blocked double")
    got = {r.host: r for r in host_trust.spread(hosts, links, steps=24).collect()}
    for w, column, kind in ((weights, 0, "trust"), (weights.T, 1, "distrust")):
        walk = (w / np.maximum(w.sum(axis=1, keepdims=True), 1)).T
        for start, name in ((seeds[:, column], kind), (np.ones(n), f"{kind}_of_all")):
            want = np.linalg.solve(np.eye(n) - host_trust.DAMPING * walk, (1 - host_trust.DAMPING) * start)
            assert [got[f"h{i}"][name] for i in range(n)] == pytest.approx(want.tolist(), abs=1e-6)


def test_one_blocked_page_does_not_block_its_host_and_links_alone_can(spark):
    to = lambda host: f'<a href="http://{host}/">x</a>'
    rows = [("http://mixed.net/es/1", "")] + [(f"http://mixed.net/{i}", "") for i in range(9)] + [("http://bad.net/fr/", ""), ("http://a.org/", ""), ("http://b.org/", to("bad.net"))]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in host_trust.judge_urls(pages).collect()}
    assert [i for i, verdict in sorted(verdicts.items()) if verdict == "block"] == [0, 10, 12]


def test_passages_are_found_despite_replaced_words(spark):
    item = sentence(5, 30)
    near = item.copy()
    near[9], near[20] = "other", "words"
    texts = [" ".join(sentence(7) + near + sentence(8)), " ".join(sentence(9)), " ".join(item).upper(), None, ""]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "too short")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in decontamination.overlaps(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (2, 0)}
    assert found[0, 0].first_word == 60 and found[0, 0].n_words == 30
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()) == [1, 3, 4]


def test_passages_are_found_wherever_enough_words_are_equal(spark):
    long = sentence(11, 59)
    rewritten = [*long[:20], *sentence(12, 15), *long[35:]]
    items, texts, places = [" ".join(long)], [" ".join(sentence(13, 9) + rewritten)], random.Random(14)
    for n, replaced in [(8, 1), (10, 2), (12, 2), (14, 2), (15, 3), (20, 4), (59, 11)] * 12:
        item = sentence(100 + len(items), n)
        items.append(" ".join(item))
        for at in places.sample(range(n), replaced):
            item[at] = "new"
        texts.append(" ".join(sentence(500 + len(items), 20) + item + sentence(900 + len(items), 20)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.overlaps(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(i, i) for i in range(len(items))}
    assert all(r.share >= 0.8 for r in found.values())
    assert found[0, 0].first_word + found[0, 0].n_words == 68 and found[0, 0].n_words >= 24


def test_seeds_look_ahead_to_the_end_of_each_text_without_a_lambda(spark):
    texts = [(n, list(range(100, 100 + n))) for n in (0, 2, 3, 9, 25)] + [(None, [7, 7, 7, 7]), (4, None)]
    rows = spark.createDataFrame(texts, "doc_id long, __words array<long>")
    seeds = decontamination.seed_places(rows, ["doc_id"])
    found = {(r.doc_id, r.place): r for r in seeds.collect()}
    assert sorted(found, key=str) == sorted([(n, i) for n, words in texts if words for i in range(len(words) - 2)], key=str)
    for (doc_id, place), r in found.items():
        for n in decontamination.DISTANCES + decontamination.CLOSE_DISTANCES:
            later = found.get((doc_id, place + n))
            assert r[f"ahead_{n}"] == (later.hash if later else None)
    plan = seeds._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan.split("posexplode", 1)[1].splitlines()[0]


def test_archives_give_back_pages_from_any_range(spark, tmp_path):
    magic = "\x1f" + "é" * 70_000
    rows = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", magic)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(warc.with_responses(pages), f"file://{tmp_path}/new")
    for size in (101, 1 << 20):
        got = {int(r.record_id): r for r in warc.read_archives(files, range_bytes=size).collect()}
        assert len(got) == 5
        assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
            1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"), 4: ("response", None), 5: ("response", None)}
        assert bytes(got[5].payload).decode() == magic and got[1].payload_bytes == 4
        assert got[1].payload_digest == warc.payload_digest(b"same")


def test_license_phrases_and_changed_notices(spark):
    notice = max(licenses.NOTICES, key=len).split()
    changed = [*notice[:8], "really", *notice[8:]]
    texts = ["Under the MIT License. under the mit license", " ".join(changed), "gnu general public license version 3", "CC BY", None, ""]
    got = {r.doc_id: r for r in licenses.scan_documents(documents(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (8, 2, 0, 4, "mit")
    assert (got[1].n_base, got[1].labels) == (0, "apache-2")
    assert (got[2].labels, got[2].first_word) == ("gpl-3", None)
    assert all((got[i].labels, got[i].score) == ("", 0.0) for i in (3, 4, 5))


def test_language_gradients_match_differences():
    net = byte_language.Network.new(["a", "b"], 1)
    windows, labels = np.random.default_rng(0).integers(0, 256, (byte_language.WINDOW, 3)), np.array([0, 1, 1])
    loss = lambda: -np.log(byte_language.label_positions(net, windows)[:, labels, np.arange(3)]).mean()
    for weight, gradient in zip(net.weights(), byte_language._gradients(net, windows, labels), strict=True):
        at = np.unravel_index(np.argmax(abs(gradient)), gradient.shape)
        old = weight[at]
        weight[at] = old + 5e-4
        up = loss()
        weight[at] = old - 5e-4
        assert gradient[at] == pytest.approx((up - loss()) / 1e-3, rel=0.05)
        weight[at] = old


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id: r for r in byte_language.document_languages(spark, sf001).collect()}
    held = [(r.lang, got[r.doc_id].lang_pred) for r in docs.collect() if got[r.doc_id].held_out]
    assert len(held) > 100 and np.mean([a == b for a, b in held]) > 0.97


def test_texts_are_kept_where_no_language_can_be_learned(spark):
    docs = documents(spark, ["Some words.", None, "", "123 _ !", "漢字"])
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [(0, None), (4, None)]


def brute_components(texts, words, percent):
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    return [min(i for i, x in enumerate(label) if x == own) for own in label]


def test_near_duplicates_as_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    texts = [None, "", "a b", "A  b", " ".join(sentence(99))]
    for group in range(8):
        words = sentence(group, 80)
        for copy in range(6):
            changed = words.copy()
            for at in random.Random(100 * group + copy).sample(range(80), copy):
                changed[at] = "new"
            texts.append(" ".join(changed))
    docs = documents(spark, texts)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs, 3, 85).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts, 3, 85)


def test_fingerprints_take_paragraphs_in_and_out(spark):
    a, b, c = (fingerprints.Fingerprint.of(" ".join(sentence(i))) for i in range(3))
    both = fingerprints.Fingerprint.of("\n".join(" ".join(sentence(i)) for i in (1, 0)))
    assert a + b == both and str(a + b) == str(both) and both - b == a and a != c
    assert both.near(a) > 0.5 > a.near(c)
    texts = ["abcdefgh", "01234567", None, "xyz" * 10]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, texts)).collect()}
    edited = ["abcdef01", "01234567"[:6], "", "xyz" * 10]
    edited[3] = edited[3][:23] + "abcdefg"
    assert [got[i].edited_sha256 for i in range(4)] == [hashlib.sha256(t.encode()).hexdigest() for t in edited]


def test_likeness_reads_every_part_of_a_paragraph():
    of, draw = fingerprints.Fingerprint.of, random.Random(21)
    # Invented characters without spaces, as in Chinese.
    a, b = ("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(2000)) for _ in range(2))
    assert of(a).near(of(a[:9] + b)) < 0.2
    assert of(a).near(of(a[:1500] + b[:500])) == pytest.approx(0.75, abs=0.1)
    short = [f"{i:03}" for i in draw.sample(range(1000), 400)]
    assert of("\n".join(short)).near(of("\n".join([*short[:399], "x"]))) > 0.9
    parts = [a * 12, "", "ab", b * 12, "word " * 30_000]
    assert (of("\n".join(parts)).likeness == sum(of(x).likeness for x in parts)).all()


def test_main_text_leaves_out_what_surrounds_it():
    page = """<header><h1>Site</h1></header><div id=menu><a href=x>Home</a></div><div class="post"><h2>A &amp; B</h2><p>First,
      with <i>te</i>xt.<p>Second here.<ul><li>one<li>two</ul></div><div class=sidebar>foo, bar.</div><script>"</p>"</script>"""
    assert main_text.main_text(page) == "A & B First, with text. Second here. one two"
    assert [main_text.main_text(x) for x in (None, "", "<p>", "plain  text")] == ["", "", "", "plain text"]


@pytest.mark.parametrize("page", [
    '<article><span class="share">Share <span>it</span> now</span><p>Body, text.</p></article>',
    '<article><p><a class="comments-link" href="#c">3</a>Body, <i aria-hidden="true"></i>text.</p></article>',
    '<article><p><span class="share">Share<p>Body, text.</article>',
    '<body class="has-sidebar"><main id="menu"><article class="post comments-open"><p>Body, text.</p></article></main></body>',
])
def test_parts_that_stand_apart_take_no_article_with_them(page):
    assert main_text.main_text(page) == "Body, text."


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "<div id=page>{}</div>"])
def test_main_text_is_the_whole_article(around):
    long = "A long paragraph, with much to say; it goes on, and on, to its end. " * 5
    parts = f'<h1>Title</h1><div class="lead">Short lead</div><div class="body"><p>{long}<p>{long}</div><figure id="f1">Caption</figure>'
    links = "<ul><li><a href=/a>First page</a><li><a href=/b>Second page</a></ul>"
    page = f"<body><div>{links}</div>{around.format(parts)}</body>"
    assert main_text.main_text(page) == f"Title Short lead {long}{long}Caption"


@pytest.mark.parametrize("frame", ['<div class="content-sidebar-wrap">{}</div>', '<div id="page" class="has-sidebar"><div class="content-sidebar">{}</div></div>', "<form action=/>{}</form>"])
def test_frames_around_the_page_keep_its_article(frame):
    inside = '<div class="menu">Home, sweet home</div>{}<div class="sidebar">More, to read</div><div id="comments"><article>Well, said</article></div>'
    for article in ("<main><p>Body, text.</main>", "<article><p>Body, text.</article>"):
        assert main_text.main_text(frame.format(inside.format(article))) == "Body, text."


def test_tokens_equal_the_tokenizers_library():
    theirs = Tokenizer.from_file(byte_bpe.default_tokenizer_file())
    ours = byte_bpe.tokenizer(open(byte_bpe.default_tokenizer_file()).read())
    draw, alphabets = random.Random(3), ["ab c'sd", "aAeE  \n\t01", "é漢😀ñ   x", "a", "=-_*# ", "ing the of tion", "\x1c\x85 b"]
    texts = ["".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.choice([1, 9, 300]))) for _ in range(300)]
    for text in [*texts, "", "a" * 3000, "ab" * 2000, "x<|endoftext|> y", "é" * 1500]:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(ours.encode(text)), "<u4").tolist() == ids
        assert "".join(ours.decode(ours.encode(text))) == text


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    tree = sharding.balanced_tree(8)
    placed = sharding.place(sharding.place(docs, tree, "doc_id", "shard"), sharding.with_new_region(tree), "doc_id", "grown")
    rows = sharding.with_slots(placed, "shard", ["doc_id"], rows_per_bucket=100).collect()
    assert {r.grown for r in rows if r.grown != r.shard} == {8}
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) == pytest.approx(625, rel=0.2)


@pytest.mark.parametrize("empty", [False, True])
def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path, empty):
    spark.createDataFrame([(0, None), (1, " ".join(sentence(4)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_documents(spark).limit(0) if empty else odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert sorted(r.doc_id for r in docs.collect()) == ([] if empty else [3, 5])


def test_tables_of_odd_rows_keep_every_row(spark, odd):
    for job, table in ((sharding.shard_documents, "documents"), (licenses.document_licenses, "documents"), (byte_bpe.document_round_trip, "documents"),
                       (fingerprints.document_fingerprints, "documents"), (near_duplicates.document_components, "documents"),
                       (warc.archive_pages, "pages"), (main_text.page_texts, "pages"), (host_trust.judge_page_urls, "pages")):
        assert job(spark, odd).count() == spark.read.parquet(os.path.join(odd, f"{table}.parquet")).count()


def test_columns_named_as_the_results_stay_apart(spark):
    docs = spark.createDataFrame([(1, "½ ² Ⅷ", None, 0.5, "x"), (2, "Some words", "en", 0.7, "y"), (3, "More words", None, None, None)],
                                 "doc_id long, text string, lang string, score double, lang_pred string")
    kept = byte_language.with_known_language(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(2, "Some words", "en", 0.7, "y"), (3, "More words", "en", None, None)]
    found = byte_language.with_language(docs)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert found.where("doc_id = 1").first().lang_pred == "und"


def test_each_further_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    for shards in range(8, 12):
        rows = sharding.place(rows, sharding.balanced_tree(shards), "doc_id", f"of{shards}")
    rows = sharding.place(rows, sharding.with_new_region(sharding.balanced_tree(8)), "doc_id", "grown").toPandas()
    assert (rows.grown == rows.of9).all()
    for before, after in ((8, 9), (9, 10), (10, 11)):
        moved = rows[rows[f"of{before}"] != rows[f"of{after}"]]
        assert set(moved[f"of{after}"]) == {before} and 150 < len(moved) < 700
