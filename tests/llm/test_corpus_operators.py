"""Each corpus operator against a brute-force answer or an exact round trip.

All texts, numbers, addresses and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netusage.llm import (
    decontamination,
    grammar,
    language_model,
    main_text,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    vector_search,
    warc,
)
from netusage.llm.components import components
from netusage.llm.tokens import encoder, vocabulary

DOCS = "doc_id long, text string, component_id string, ids string"
ODD = [None, "", " \n\t ", "one", "One", "one  two", "a\n\nb  c ", "don't stop, 3rd Übung!\n", "x" * 50_000, "漢字 😀 end", "a <|endoftext|> b"]


def words(seed: int, n: int, of: int = 4000) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(of)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, long ones, copies, repeated ids, a null id and columns named like results."""
    texts = [*ODD, words(1, 3000), words(1, 3000), words(2, 40), words(2, 40) + " more"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id here", "x", "y"), (3, "one", "x", "y")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def plain_ids(text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(vocabulary())
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_encoder_equals_library():
    pick = random.Random(5)
    parts = ["a", "The", "Ü", "'s", " ", "  ", "\n", "\t", ".", ",", "!?", "23", "<|endoftext|>", "漢", "😀", "\x1c", " ", "ß", "-"]
    for text in [*ODD, *("".join(pick.choices(parts, k=10)) for _ in range(500))]:
        assert encoder(vocabulary())(text) == plain_ids(text)[:-1].tobytes(), repr(text)


def test_encoder_equals_library_on_accents_and_signs():
    words = ["été", "Ñandú", "ªº", "ɏɐ", "ǅ", "don't", "x's", "y'.", "a&&&", "é#$", "b_c", "(d)", "e^", "ß—", "Ŀ12", "'ll", "i\u0307", "\u00adz", "µ%"]
    for text in (" ".join(words), " ".join(reversed(words)), "\n".join(words), " ".join(w + "," for w in words)):
        assert encoder(vocabulary())(text) == plain_ids(text)[:-1].tobytes(), repr(text)


def test_packing(docs, empty):
    rows = packing.pack(docs, vocabulary(), longest=64).collect()
    texts = [(r.doc_id, plain_ids(r.text)) for r in docs.collect()]
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in texts)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in rows:
        assert r.length <= 64 and r.length & (r.length - 1) == 0 and r.offset == 0
        assert any(i == r.doc_id and ids[r.start : r.start + r.length].tobytes() == r.ids for i, ids in texts)
    assert packing.pack(empty, vocabulary()).count() == 0


def test_token_shards(spark, docs, empty, tmp_path):
    grammar.write_shards(docs, f"{tmp_path}/shards", vocabulary(), shard_ids=2000)
    got = sorted(grammar.read_documents(spark.read.parquet(f"{tmp_path}/shards")).collect(), key=lambda r: r.start)
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    start = 0
    for row, doc in zip(got, order, strict=True):
        ids = plain_ids(doc.text)
        assert tuple(row) == (doc.doc_id, start, len(ids), crc32(ids))
        start += len(ids)
    grammar.write_shards(empty, f"{tmp_path}/none", vocabulary())
    assert grammar.read_documents(spark.read.schema(grammar.SHARD_COLUMNS).parquet(f"{tmp_path}/none")).count() == 0


@pytest.mark.parametrize("first_rule", [60, 70_000])
def test_grammar_ranges(first_rule):
    ids = np.random.default_rng(1).integers(0, 6, 5000).astype("<u4")
    ids[1000:1200] = 3
    rules, lengths, symbols = grammar.compress(ids, first_rule)
    assert len(symbols) < len(ids) / 2
    shard = {"rules": rules.tobytes(), "rule_lengths": lengths.tobytes(), "symbols": symbols.tobytes(), "first_rule": first_rule}
    for start, stop in [(0, 5000), (0, 1), (990, 1205), (4999, 5000)]:
        assert (grammar.read_range(shard, start, stop) == ids[start:stop]).all()


def test_rare_pairs_are_not_sorted(monkeypatch):
    """Only pairs that may be frequent are worth sorting, and no frequent one is missed."""
    pick, runs, ordered = np.random.default_rng(2), grammar.runs, []
    ids = pick.integers(0, 50_000, 40_000).astype("<u4")
    ids[:4000] = np.tile(np.arange(4), 1000)
    monkeypatch.setattr(grammar, "runs", lambda pairs: ordered.append(len(pairs)) or runs(pairs))
    rules, _, symbols = grammar.compress(ids, 50_257)
    assert {(0, 1), (2, 3)} <= set(map(tuple, rules.tolist())) and len(symbols) < 36_100
    assert ordered[0] < len(ids) / 2
    for kind in (np.uint32, np.uint64):
        pairs = pick.zipf(1.3, 30_000).clip(0, 1 << 31).astype(kind)
        values, counts = np.unique(pairs, return_counts=True)
        frequent = np.flatnonzero(np.isin(pairs, values[counts >= 8]))
        assert np.isin(frequent, grammar.maybe_frequent(pairs, 8)).all()


def test_reading_expands_each_symbol_once(monkeypatch):
    ids, expand, expanded = np.tile(np.arange(40, dtype="<u4"), 100), grammar.expand, []
    rules, lengths, symbols = grammar.compress(ids, 60)
    shard = {"rules": rules.tobytes(), "rule_lengths": lengths.tobytes(), "symbols": symbols.tobytes(), "first_rule": 60}
    monkeypatch.setattr(grammar, "expand", lambda symbols, *more: expanded.extend(symbols) or expand(symbols, *more))
    assert (grammar.read_range(shard, 0, len(ids)) == ids).all()
    assert len(expanded) == len(set(expanded)) < len(symbols)


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = dict(components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100: 90, 90: 90, 95: 90}


def brute_force(rows: list[tuple], size: int) -> dict:
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(found))
        sets[i] = {tuple(found[k : k + n]) for k in range(len(found) - n + 1)} if found else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(spark, docs, empty, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 16)  # the large group needs several blocks
    pick, base = random.Random(3), words(9, 150).split()
    rows = [(i, r) for i, r in enumerate(ODD)]
    for i in range(20, 90):
        copy = list(base)
        for place in pick.sample(range(150), pick.randrange(14)):
            copy[place] = f"new{pick.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    rows += [(200, words(9, 150)), (201, words(9, 150).upper()), (300, words(4, 200))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, size)
    assert near_duplicates.near_duplicates(docs, size).count() == docs.count()
    assert near_duplicates.near_duplicates(empty, size).count() == 0
    kept = near_duplicates.keep_one(docs, size)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id > 10").collect()) == [11, 13]
    named = docs.select("*", F.lit(0).alias("kept_id"), F.lit(0).alias("class_id"))
    assert near_duplicates.keep_one(named, size).columns == named.columns


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><header class=top>Site name</header><div class="cookie-notice">We use cookies here.</div>
<article><h1>A  title&amp;more</h1><!-- <p>no</p> --><p>First <b>bold</b>&nbsp;words.<br>Next line.<p>Ti.</p><form><input>Your name</form>
<div class="comments"><p>I disagree with all of this, my friend.</p></div></article>
<aside>Other stories</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>cut <a href='"), (None, "u", PAGE)]
    got = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = "A title&more First bold words. Next line. Ti."
    assert [(r.page_id, r.text) for r in got][:3] == [(1, want), (2, ""), (3, "")]
    assert got[4].text == want and all(r.n_chars == len(r.text) for r in got)
    long = "It was a long and quiet evening by the lake, and nobody in the village had yet thought of going home. " * 3
    page = f"<div><a>One</a></div><div><a>Two</a></div><div>{long}</div><div>{long}</div><div><a>More</a> <a>links</a></div>"
    assert main_text.extract(page) == f"{long}{long}".strip()


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("<body>", '<body class="single has-sidebar">'),
        ("<article>", '<article class="post social-issues">'),
        ("<footer>.*?</footer>", ""),
        ("<footer>.*?</footer>|<nav>.*?</nav>|<header.*?</header>|<div class=.cookie.*?</div>|<aside>.*?</aside>", ""),
        ("<(/?)article>", r"<\1div>"),
        ("<footer>(.*?)</footer>", r'<div id="site-footer">\1</div>'),
    ],
)
def test_main_text_does_not_depend_on_names_or_menus(old, new):
    page = re.sub("<p>Ti.</p>", f"<p>{words(5, 40)}</p>", PAGE)
    assert words(5, 40) in main_text.extract(page)
    assert main_text.extract(re.sub(old, new, page, flags=re.DOTALL)) == main_text.extract(page)


def test_main_text_of_a_single_paragraph():
    for page in ("<p>Only this.</p>", "<html><body class=widget><main><p>Only this.</p></main></body></html>", "Only this."):
        assert main_text.extract(page) == "Only this."


def test_archive(spark, tmp_path):
    page = "<p>é" + "x" * 2500
    rows = [(1, "http://a b", page), (7, "u", page), (3, None, page), (4, "u", "<p>"), (5, "u", "<p>"), (6, "u", None), (None, "u", page)]
    rows += [(8, "u", page + "!"), (8, "u", page + "!")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w", chunk_bytes=999)
    chunks = spark.read.parquet(f"{tmp_path}/w")
    got = [tuple(r)[:5] for r in warc.read_archive(chunks).collect()]
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        again = html == page and page_id != 7
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 7 if again else None))
    assert sorted(got, key=str) == sorted(want, key=str)
    whole = sorted(chunks.where("record_id = '<urn:page:7>'").collect(), key=lambda r: r.chunk)
    assert b"".join([whole[0].header, *(r.data for r in whole)]).endswith(b"\r\n\r\n" + page.encode())
    with pytest.raises(Exception, match="lacks chunks"):
        warc.read_archive(chunks.where("not (record_id = '<urn:page:7>' and chunk = 1)")).collect()
    swapped = F.expr("if(record_id = '<urn:page:7>' and chunk < 2, 1 - chunk, chunk)")
    for damaged in (chunks.withColumn("chunk", swapped), chunks.where("not (record_id = '<urn:page:7>' and chunk = 0)")):
        with pytest.raises(Exception, match="out of order"):
            warc.read_archive(damaged).collect()


def test_archive_of_no_pages(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/w")
    assert warc.read_archive(spark.read.parquet(f"{tmp_path}/w")).count() == 0


@pytest.mark.parametrize("scale", [1, 256, 10**6])
def test_nearest_vectors(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "VECTORS", 50)
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    random_vectors = np.random.default_rng(2).normal(0, 0.3, (300, 8))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random_vectors)]
    rows += [(i, rows[3][1]) for i in range(300, 320)]
    whole = {i: np.floor(scale * np.array(v)).astype(int) for i, v in rows}
    rows += [(400, None), (450, [float("nan")] * 8), (500, [None] * 8), (None, rows[1][1]), (550, [1.0]), (600, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, F.col("vec_id") % 50 == 0, scale=scale)
    want = set()
    for q in range(0, 320, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, k + 1, i, -score) for k, (score, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_cells_bound_scores_and_leave_few_vectors_open(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 1e5, (2000, 16))).astype(np.int64)
    steps, cells = vector_search.quantise(vectors)
    below, above = vector_search.bounds(vectors[:40], steps, cells)
    exact = vectors[:40] @ vectors.T
    assert (below <= exact).all() and (exact <= above).all() and steps.min() > 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    left = vector_search.left_open(table, table.where("vec_id < 40"), 5).count()
    assert 40 * 5 <= left < 40 * 100


def test_pseudonyms(spark, docs, empty):
    texts = [
        "call +1 (988) 555-2485 or pay 4041894974608795, not 4041894974608794",
        "again +1 (988) 555-2485; born 1984-03-12, not 2024-13-45",
        "mail a.b_c@x.org from 10.20.30.40 (300.1.1.1) with password=hunter22x under CC BY-NC 4.0.",
    ]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    a, b, c = (r.text for r in pseudonyms.pseudonymise(frame, "k").orderBy("doc_id").collect())
    phone = re.search(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", a)[0]
    assert phone != "+1 (988) 555-2485" and phone in b
    card = re.search(r"pay (4\d{15}), not 4041894974608794$", a)[1]
    digits = [int(x) * (2 - i % 2) for i, x in enumerate(card)]
    assert card != "4041894974608795" and sum(x - 9 * (x > 9) for x in digits) % 10 == 0
    assert re.search(r"born \d{4}-\d\d-\d\d, not 2024-13-45$", b) and "1984-03-12" not in b
    assert re.fullmatch(r"mail \w\.\w_\w@x\.org from [\d.]+ \(300\.1\.1\.1\) with password=[a-z]{6}\d\d[a-z] under CC BY-NC 4\.0\.", c)
    assert not any(x in c for x in ("a.b_c", "10.20.30.40", "hunter22x"))
    assert sorted(map(str, pseudonyms.pseudonymise(docs, "k").drop("n_pseudonyms").collect())) == sorted(map(str, docs.collect()))
    assert pseudonyms.pseudonymise(empty, "k").count() == 0


@pytest.mark.parametrize(
    "secret",
    [
        "555-123-4567", "555.123.4567", "api-key: a8Fk2Lq9Zx", 'password="P@ssw0rd!x"', "token=abcDEF12.ghiJKL34.mnoPQR56",
        "secret='x9!y'", "passwd: ab12", "token = " + "Ab1" * 300,
    ],
)
def test_whole_secrets_are_replaced(spark, secret):
    text = f"use {secret} now"
    made = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k", count=None).first().text
    shape = lambda t: re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", t)))
    keyword = re.match(r"(?:[a-z-]+[:= ]+[\"']?)?", secret)[0]
    value = re.match(r"[^\"' ]+", secret[len(keyword) :])[0]
    assert value not in made and shape(made) == shape(text) and keyword in made
    hidden = made[len("use " + keyword) :]
    changed = [a != b for a, b in zip(hidden, value) if a.isalnum()]
    assert sum(changed) > len(changed) / 2


def test_pseudonyms_are_one_to_one(spark):
    days = spark.sql("select explode(sequence(date'1900-01-01', date'2099-12-31')) as day").selectExpr("cast(day as string) as text")
    made = pseudonyms.pseudonymise(days, "k")
    assert made.select("text").distinct().count() == made.count() == 17 * 4297


@pytest.fixture(scope="module")
def stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_on_held_out_documents(stored_documents, docs, empty):
    documents, labels = stored_documents
    rows = quality.quality_scores(documents, labels).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(docs, labels).collect())
    assert quality.quality_scores(docs, labels.limit(0)).count() == docs.count()
    assert quality.quality_scores(empty, labels).count() == 0
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_quality_of_single_sentences(stored_documents):
    documents, labels = stored_documents
    good = documents.join(labels.where("quality = 1 and toxic = 0"), "doc_id").where(quality.held_out())
    sentences = good.selectExpr("-1 - doc_id as doc_id", "concat(substring_index(text, '.', 1), '.') as text")
    scored = quality.quality_scores(documents.select("doc_id", "text").union(sentences), labels).where("doc_id < 0")
    found = [r.predicted for r in scored.collect()]
    assert len(found) > 30 and np.mean(found) > 0.95


@pytest.mark.parametrize("tag", ['<svg class="x" />', "<svg/>", "<button>", "<select>", "<object data='a'>", "<video>"])
def test_main_text_goes_on_behind_an_element_without_end(tag):
    before, after = words(80, 40), words(81, 40)
    page = f"<body><article><p>{before}</p>{tag}<p>{after}</p></article></body>"
    texts = lambda x: [text for _, text, _ in main_text.text_blocks(x)]
    assert texts(page) == [before, after]
    assert texts(page.replace(tag, "<svg><text>no</text></svg><button>no</button>")) == [before, after]


def test_language_model(spark, stored_documents, docs, empty):
    documents, _ = stored_documents
    text = documents.where("lang = 'en' and n_chars > 3000").first().text.split(" ")
    mixed = random.Random(1).sample(text, len(text))
    both = spark.createDataFrame([(-1, " ".join(text)), (-2, " ".join(mixed))], "doc_id long, text string")
    scored = language_model.score_documents(documents.select("doc_id", "text").union(both), vocabulary())
    per_token = {r.doc_id: r.per_token for r in scored.where("doc_id < 0").collect()}
    assert per_token[-1] > per_token[-2]
    got = language_model.score_documents(docs, vocabulary()).collect()
    assert sorted(r.n_tokens for r in got) == sorted(len(plain_ids(r.text)) - 1 for r in docs.collect())
    assert all(r.log_likelihood < 0 if r.n_tokens else r.per_token is None for r in got)
    assert language_model.score_documents(empty, vocabulary()).count() == 0


def test_language_model_by_hand():
    """Each token's chance from plain loops over its neighbours, classes and decisions."""
    pick = np.random.default_rng(3)
    known = language_model.Choices.of(pick.integers(0, 50, 900).astype(float))
    ids = np.concatenate([[-1, -1], pick.integers(0, 900, 60), [-1, -1], pick.integers(0, 900, 5), [-1, -1]])
    p = language_model.start(known)
    for _ in range(3):
        language_model.learn(p, known, ids, 0.5)
    expected = []
    for i in np.flatnonzero(ids >= 0):
        near = [p["embed"][ids[i + o] % (language_model.ROWS - 1) + 1 if ids[i + o] >= 0 else 0] for o in language_model.OFFSETS]
        hidden = np.tanh(sum(e * w for e, w in zip(near, p["near"], strict=True)) + p["bias"])
        classes = np.exp(np.append(hidden, 1) @ p["out"])
        log = np.log(classes[known.classes[ids[i]]] / classes.sum())
        for at in range(known.first[ids[i]], known.first[ids[i]] + known.steps[ids[i]]):
            node = known.nodes[at]
            log -= np.log1p(np.exp(-known.sides[at] * (hidden @ p["turn"][node] + p["odds"][node])))
        expected.append(log)
    assert language_model.forward(p, known, ids).logs == pytest.approx(expected, abs=1e-4)


def test_language_model_with_large_weights():
    """What all classes have in common cancels out, also where e to that power is no single-precision number."""
    pick, gap = np.random.default_rng(5), np.full(2, -1)
    known = language_model.Choices.of(pick.integers(0, 50, 900).astype(float))
    ids, p = np.concatenate([gap, pick.integers(0, 900, 60), gap]), language_model.start(known)
    q = {name: values.copy() for name, values in p.items()}
    q["out"][-1] += 100
    assert language_model.forward(q, known, ids).logs == pytest.approx(language_model.forward(p, known, ids).logs, abs=1e-4)
    for each in p, q:
        language_model.learn(each, known, ids, 0.5)
    q["out"][-1] -= 100
    assert all(q[name] == pytest.approx(p[name], abs=1e-4) for name in p)


def test_language_model_predicts_within_a_class(monkeypatch):
    """With one class for all ids, only the decisions within it can tell which id fits its neighbours."""
    monkeypatch.setattr(language_model, "CLASSES", 1)
    pick, gap = np.random.default_rng(1), np.full(2, -1)
    pairs = lambda shift: np.concatenate([[100 + i, 200 + (i ^ shift)] for i in pick.permutation(16)])
    stream = np.concatenate([gap, *(x for _ in range(3000) for x in (pairs(0), gap))])
    known = language_model.Choices.of(np.bincount(stream[stream >= 0], minlength=300))
    p = language_model.start(known)
    score = lambda ids: language_model.forward(p, known, np.concatenate([gap, ids, gap])).logs.mean()
    assert score(pairs(0)) == pytest.approx(-np.log(32), abs=0.01)
    for part in language_model.spans(stream, language_model.STEP):
        language_model.learn(p, known, part, 0.5)
    assert score(pairs(0)) > score(pairs(1)) + 0.1
    chances = [np.exp(language_model.forward(p, known, np.array([-1, -1, 100, i, 101, -1, -1])).logs[1]) for i in range(300)]
    assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_decontamination(spark, docs, empty):
    item, short = words(50, 40), words(51, 9)
    changed = item.split()
    changed[5::9] = ["other"] * len(changed[5::9])
    rows = {
        1: f"{words(60, 80)} {item.upper()}, {words(61, 30)}",
        2: f"{words(62, 80)}\n{' '.join(changed)} end",
        3: f"{words(63, 20)} {' '.join(item.split()[10:28])} {words(64, 20)}",
        4: f"{words(65, 20)} {' '.join(item.split()[10:20])} {words(66, 20)}",
        5: f"so {short}.",
        6: words(67, 4000),
    }
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "two words"), (None, item)], "item_id long, text string")
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaks(frame, bench).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (5, 2)}
    assert [r.doc_id for r in decontamination.without_leaks(frame, bench).orderBy("doc_id").collect()] == [4, 6]
    assert decontamination.leaks(docs, bench).count() == 0 == decontamination.leaks(empty, bench).count()
    assert decontamination.without_leaks(docs, bench.limit(0)).count() == docs.count()


def test_pipeline(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 100 < len(ids) < spark.read.parquet(f"{folder}/documents.parquet").count()


def test_pipeline_with_odd_documents(spark, tmp_path):
    import corpus_pipeline

    good = [(i, words(i, 60 + i).capitalize() + ".", 1, 7) for i in range(40)]
    odd = [(100, None, 0, 7), (101, "", 0, 7), (102, " ", 0, 7), (None, words(7, 50), 0, 7), (3, good[3][1], 0, 7), (103, good[4][1], 0, 7)]
    schema = "doc_id long, text string, n_pseudonyms int, kept_id int"
    benchmark = spark.createDataFrame([(1, " ".join(good[5][1].split()[10:40])), (2, None)], "item_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    for name, rows in (("some", good + odd), ("none", [])):
        for table, frame in (("documents", spark.createDataFrame(rows, schema)), ("benchmark", benchmark), ("labels", labels)):
            frame.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    ids = [r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").where("start = 0").collect()]
    kept = [i for i in ids if i is not None and i < 100]
    assert sorted(kept) == [i for i in range(40) if i != 5] and 103 not in ids
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
