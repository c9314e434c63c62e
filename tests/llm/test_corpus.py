"""Corpus operators against brute force, exact round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigil.llm import arrays, attention, decontamination, jobs, main_text, mixing
from vigil.llm.line_dedup import kept_text, repeated_lines
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.spot_signatures import fingerprint, likeness, similar_sets, spot_signatures, with_next
from vigil.llm.token_shards import WaveletMatrix, encode_corpus, pack
from vigil.llm.toxicity import fit_toxicity, toxicity

COLUMNS = "doc_id long, text string, source string, score double, n long, part int, key string"


def made_up(rows):
    """Rows with extra columns whose names the operators use themselves."""
    return [(i, t, s, 0.5, 7, 3, "k") for i, t, s in rows]


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs, empty and very long texts, repeated rows and ties."""
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rnd.choice(words) for _ in range(60)]
    rows = [(1, None, "a"), (2, "", "a"), (3, "  \n\t ", None), (None, "no id here", "b"), (None, None, None)]
    rows += [(4, "one two", "b"), (5, "ONE  two", "b"), (6, " ".join(words * 300), "a"), (6, " ".join(words * 300), "a")]
    for i in range(10, 60):
        copy = list(base)
        for _ in range(i % 5):
            copy[rnd.randrange(60)] = rnd.choice(words)
        rows.append((i, " ".join(copy) + "\nA line that all of them share\n", "ab"[i % 2]))
    rows += [(i, " ".join(rnd.choice(words) for _ in range(40)), "c") for i in range(60, 90)]
    return spark.createDataFrame(made_up(rows), COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def check_groups(documents):
    """Compare near-duplicate groups with those of all pairs."""
    sets, parent = {}, {}
    for r in documents.where("doc_id IS NOT NULL").collect():
        words = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[r.doc_id] = r.doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    rows = near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            want = root(r.doc_id)
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want, want == r.doc_id)


def test_near_duplicates_equal_brute_force(odd, empty):
    check_groups(odd)
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_around_a_common_passage(spark):
    """Texts that are alike enough to share index keys, but mostly not to be linked."""
    rnd = random.Random(5)
    passage = [f"p{i}" for i in range(70)]
    rows = [(i, " ".join(passage + [f"w{rnd.randrange(9000)}" for _ in range(rnd.randrange(8, 40))])) for i in range(150)]
    rows += [(200 + i, text + " and more") for i, text in rows[::9]]
    check_groups(spark.createDataFrame(rows, "doc_id long, text string"))


def test_repeated_lines_stay_in_the_first_document_only(odd, empty):
    dropped = {r.doc_id: r.dropped for r in repeated_lines(odd).collect()}
    first = {}
    for r in sorted(odd.where("doc_id IS NOT NULL AND text IS NOT NULL").collect(), key=lambda r: r.doc_id):
        lines = r.text.encode().split(b"\n")
        keep = [x for x in lines for k in [x.strip().lower()] if len(k) < 10 or first.setdefault(k, r.doc_id) == r.doc_id]
        assert kept_text(r.text.encode(), dropped.get(r.doc_id)) == (b"\n".join(keep), len(lines), len(lines) - len(keep))
    assert repeated_lines(empty).count() == 0


@pytest.mark.parametrize(("n", "top"), [(0, 1), (1, 1), (3, 2), (70_000, 49_408), (40_000, 3)])
def test_wavelet_matrix_round_trip(n, top):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, top, n)
    matrix = WaveletMatrix(pack(ids))
    assert (matrix.ids() == ids).all() and len(matrix) == n
    for i in rng.integers(0, n, 20).tolist() if n else ():
        token, places = int(ids[i]), np.flatnonzero(ids == ids[i])
        nth = int(rng.integers(len(places)))
        assert matrix[i] == token and matrix.count(token) == len(places) and matrix.find(token, nth) == places[nth]
        assert matrix.count(token, 0, i) == (ids[:i] == token).sum()
    assert matrix.count(1 << 20) == 0 and matrix.find(1 << 20) == -1


def test_token_shards_hold_what_the_tokenizer_gives(odd, empty):
    import zlib

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    texts = defaultdict(list)
    for r in odd.collect():
        texts[r.doc_id].append(r.text or "")
    rows = sorted(encode_corpus(odd, jobs.tokenizer_file()).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))
    at = 0
    for r in rows:
        sums = {zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4")) for t in texts[r.doc_id]}
        assert r.start == at and r.ids_crc32 in sums
        at += r.n_tokens
    assert encode_corpus(empty, jobs.tokenizer_file()).count() == 0


def test_texts_with_more_words_than_the_table_holds(monkeypatch):
    from vigil.llm import word_tokens

    texts = arrays.texts_of(pa.array(["", " ".join(f"Word{i}, x{i % 7}" for i in range(500)) + " ", None, "one two"]))
    ids, bounds = word_tokens.WordTokens(jobs.tokenizer_file()).encode(texts)
    monkeypatch.setattr(word_tokens, "MAX_WORDS", 64)
    few, few_bounds = word_tokens.WordTokens(jobs.tokenizer_file()).encode(texts)
    assert few.tolist() == ids.tolist() and few_bounds.tolist() == bounds.tolist()


def test_table_of_word_pieces_stays_small(monkeypatch):
    from vigil.llm import word_tokens

    letters = "abcdefghij"
    texts = arrays.texts_of(pa.array([" ".join(f"{a}{b}q{c}," for a in letters for b in letters for c in letters)]))
    ids, _ = word_tokens.WordTokens(jobs.tokenizer_file()).encode(texts)
    monkeypatch.setattr(word_tokens, "MAX_PIECES", 50)
    small = word_tokens.WordTokens(jobs.tokenizer_file())
    assert small.encode(texts)[0].tolist() == ids.tolist() and len(small.pieces) <= 52


def test_mix_meets_its_targets(odd, empty):
    taken, quota = Counter(), {}
    rows = jobs.mixed(odd).collect()
    assert len(rows) == odd.count() and all(0 <= r.copies <= 2 for r in rows)
    for r in rows:
        taken[r.source] += r.size * r.copies
        quota[r.source] = r.target
    assert all(abs(taken[s] - quota[s]) <= 60 for s in quota if s != "a")
    assert jobs.mixed(empty).count() == 0


def test_flow_repeats_as_little_as_possible():
    given = mixing.route({"a": (100, ["x", "y"]), "b": (50, ["y"]), "c": (10, ["x"])}, {"x": 150, "y": 90}, 2)
    assert sum(given.values()) == 240 and given["b"] >= 50 and given["c"] >= 10


def test_edit_distance_equals_dynamic_programming():
    rnd = random.Random(1)
    for _ in range(200):
        a, b = (bytes(rnd.choices(b"abc", k=rnd.randint(*k))) for k in ((1, 12), (0, 25)))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
            row = new
        assert decontamination.edits(a, b) == min(row)


def test_edited_passages_are_found(spark, odd, empty):
    item = "The quick brown fox jumps over the lazy dog while forty two engineers watch in silence"
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "!!!")], "item_id long, text string")
    edited = item.upper().replace("BROWN", "BRWN").replace(" DOG", ", DOGS")
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(100, f"x {edited} y"), (101, item[:40])], "a long, b string"))
    found = decontamination.benchmark_passages(docs, items).collect()
    assert [tuple(r) for r in found] == [(100, 1, 2)]
    assert decontamination.benchmark_passages(empty, items).count() == 0


def test_main_text_without_furniture(spark):
    page = (
        "<html><head><title>t</title></head><body><div id='top-menu'>x</div><div class=c>Hi <b>the</b>re<br>you &amp; me"
        "<p>two<p>three</div><script>if(a<b)</script><form>f</form><ul class='comments'><li>c</ul><!-- n --></body>"
    )
    assert [b.text for b in main_text.blocks(page)] == ["Hi there you & me", "two", "three"]
    # Pages of one site share a paragraph that no role marks.
    site = [(i, f"http://s.example/{i}", f"<div class=x><p>Same on all</div><div class=y><p>Text {i}</div>") for i in range(9)]
    rows = main_text.main_texts(
        spark.createDataFrame([*site, (90, None, None), (91, "", ""), (92, "u", "plain")], "page_id long, url string, html string")
    ).collect()
    want = {i: f"Text {i}" for i in range(9)} | {90: "", 91: "", 92: "plain"}
    assert {r.page_id: r.text for r in rows} == want


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ("<div class='has-sidebar'><article><p>Whole text</article><div class=sidebar>x</div></div>", ["Whole text"]),
        ("<body><form><div>top</div><main><p>Whole text</main></form><footer>f</footer></body>", ["Whole text"]),
        ("<main><h1>Title</h1><div class='has-sidebar'><article><p>Whole text</article></div></main>", ["Title", "Whole text"]),
        ("<article><p>Text</article><div class=comments><article><p>A longer comment</article></div>", ["Text"]),
        ("<div><p>A text without a mark</div><div class=related><article>Teaser</article></div>", ["A text without a mark"]),
        ("<div><p>Text</div><form><p>Name</form>", ["Text"]),
        ("<article><h2 id='related-work'>Related work</h2><p>a</article>", ["Related work", "a"]),
        ("<article><section id='search-algorithms'><p>a</section><section id='social-history'>b</section></article>", ["a", "b"]),
        ("<div><p id='share-price'>a</p><p class='comment-list'>c</p></div>", ["a"]),
        ("<article><div class=header><h1>Title</h1></div><div class='related-posts'>x</div></article>", ["Title"]),
        ("<article><table><tr><td>a</td><td>b</td></tr><tr><th>c<td>d</table></article>", ["a b", "c d"]),
    ],
)
def test_wrappers_of_the_article_are_not_furniture(page, want):
    assert [b.text for b in main_text.blocks(page)] == want


def test_site_decides_where_no_mark_tells_template_from_content(spark):
    """No tag or name here says which branch holds the article."""
    page = (
        "<body><div class=a1><a>Home</a> <a>About us</a></div><div class=b2><h1>Title {0}</h1><p>First part of {0}"
        "<p>Second part of {0}</div><div class=c3><p>All rights reserved</p><p>Made with care</p></div>"
    )
    rows = [(i, "http://plain.example/", page.format(i)) for i in range(12)]
    # Too few pages to tell: all of their text stays.
    rows += [(i, "http://small.example/", page.format(i)) for i in range(20, 22)]
    got = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    own = {i: f"Title {i}\n\nFirst part of {i}\n\nSecond part of {i}" for i in [*range(12), 20, 21]}
    whole = {i: f"Home About us\n\n{own[i]}\n\nAll rights reserved\n\nMade with care" for i in (20, 21)}
    assert {r.page_id: r.text for r in got} == own | whole


def test_main_text_of_no_pages(spark):
    assert main_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0


def test_copies_of_a_page_are_not_a_template(spark):
    page = "<head><title>{}</title></head><div class=x><p>{}</div>"
    rows = [(i, "http://copies.example/", page.format(i, "An article" if i < 4 else "Another one")) for i in range(5)]
    # Of a branch that most pages share, one page has a text of its own.
    rows += [(i, "http://site.example/", page.format(i, "Same" if i < 19 else "Unlike") + f"<ul><li>{i}</ul>") for i in range(10, 20)]
    got = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = {i: "An article" for i in range(4)} | {4: "Another one"} | {i: str(i) for i in range(10, 19)} | {19: "Unlike\n\n19"}
    assert {r.page_id: r.text for r in got} == want


def test_next_text_and_likeness(spark, odd):
    rows = odd.where("doc_id IS NOT NULL").select("doc_id", "text").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in rows.collect()}
    order = sorted(texts, reverse=True)
    follows = dict(zip(order, order[1:] + order[:1]))
    for parts in (1, 4, 30, 700):
        found = with_next(rows, parts).collect()
        assert {r.doc_id: r.next_text for r in found} == {i: texts[follows[i]] for i in texts} and len(found) == len(texts)
    pair = spark.createDataFrame([("the big cat sat down", "the big cat sat down"), ("", None), ("a", "")], "a string, b string")
    sets = pair.select(spot_signatures(F.col("a")).alias("a"), spot_signatures(F.col("b")).alias("b"))
    got = sets.select(likeness(F.col("a"), F.col("b")), fingerprint(F.col("a")) == fingerprint(F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(1.0, True), (1.0, True), (0.0, False)]


@pytest.mark.parametrize("limit", [0.3, 0.5, 0.75, 1.0])
def test_similar_sets_equal_brute_force(spark, limit):
    rnd = random.Random(11)
    sets = {0: [], 1: [5], 2: [5], 3: [5, 6], 4: [5, 6, 7, 8]}
    for i in range(10, 160):
        # Most hold a passage that many share; some are edited copies of others.
        base = set(sets[rnd.randrange(10, i)]) if i > 20 and i % 3 == 0 else set(range(100, 100 + rnd.randrange(2, 12)))
        sets[i] = sorted(base | {rnd.randrange(10_000) for _ in range(rnd.randrange(8))})
    first = {}
    for i, s in sets.items():
        first.setdefault(tuple(s), i)
    want = {}
    for x, a in first.items():
        for y, b in first.items():
            shared = len(set(x) & set(y))
            if a < b and x and y and shared / (len(x) + len(y) - shared) >= limit:
                want[a, b] = pytest.approx(shared / (len(x) + len(y) - shared))
    rows = [*sets.items(), (None, [5, 6]), (3, [5, 6])]
    found = similar_sets(spark.createDataFrame(rows, "id long, signatures array<long>"), limit).collect()
    assert {(r.a, r.b): r.likeness for r in found} == want and len(found) == len(want)


def test_long_runs_of_common_words_have_signatures(spark):
    run = spark.range(1).select(F.concat(F.repeat(F.lit("the of "), 200_000), F.lit("big black cat")).alias("t"))
    same = spark.range(1).select(F.lit("the big black cat").alias("t"))
    a, b = (df.select(spot_signatures(F.col("t"))).first()[0] for df in (run, same))
    assert a == b and len(a) == 1


def test_toxic_texts_score_higher(spark, odd):
    rnd = random.Random(5)
    rows = []
    for i in range(1000, 1600):
        words = [f"w{rnd.randrange(300)}" for _ in range(30)]
        if i % 3 == 0:
            words[rnd.randrange(30)] = rnd.choice(["zork,", "Blarg"])  # made-up insults
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 1450").select("doc_id", "toxic"))
    rest = toxicity(docs.where("doc_id >= 1450"), weights).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in rest) >= 0.95 * len(rest)
    assert toxicity(odd, weights).where("score BETWEEN 0 AND 1").count() == odd.count()


def test_small_documents_are_used_again_where_a_large_one_does_not_fit(spark):
    rows = [(0, 1000, ["a"], 5), *[(i, 10, ["a"], i) for i in range(1, 41)], (50, 0, ["a"], 1), (51, 7, None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>, order long")
    taken = {r.doc_id: r.copies for r in mixing.mix(documents, {"a": 700}).collect()}
    assert taken[0] == 0 and taken[51] == 0 and sum(10 * taken[i] for i in range(1, 41)) == 700
    assert max(taken.values()) == 2


def test_attention_gradient():
    rng = np.random.default_rng(0)
    vector = attention.initial().astype(np.float64) + 0.05 * rng.normal(size=len(attention.initial()))
    before, after = rng.integers(0, attention.CLASSES, (2, 3, attention.WINDOW))
    prior = rng.normal(size=(before.size, attention.CLASSES))

    def loss(v):
        return -attention.log_probabilities(attention.unpack(v), before, prior, after).mean()

    grad = attention.gradient(vector, before, prior, after)
    for i in rng.integers(0, len(vector), 30):
        step = np.zeros_like(vector)
        step[i] = 1e-5
        assert abs((loss(vector + step) - loss(vector - step)) / 2e-5 - grad[i]) < 1e-6


def test_attention_equals_its_plain_formula():
    rng = np.random.default_rng(3)
    w = attention.unpack(attention.initial().astype(np.float64) + 0.3 * rng.normal(size=len(attention.initial())))
    before, after = rng.integers(0, attention.CLASSES, (2, attention.WINDOW))
    prior, x = rng.normal(size=(attention.WINDOW, attention.CLASSES)), w["embed"][before] + w["place"]
    expected = []
    for i in range(attention.WINDOW):
        seen = np.exp((x[i] @ w["query"]) @ (x[: i + 1] @ w["key"]).T)
        logits = seen @ (x[: i + 1] @ w["value"]) / seen.sum() @ w["out"] + w["last"][before[i]] + prior[i]
        expected.append(logits[after[i]] - np.log(np.exp(logits).sum()))
    for first in (0, 8):
        found = attention.log_probabilities(w, before[None], prior[first:], after[None, first:], first)[0]
        assert np.allclose(found, expected[first:])


def test_windows_score_each_token_once():
    sizes = np.array([1, 0, 32, 33, 56, 57, 400])
    starts, context = attention.windows(sizes)
    text, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
    seen = np.zeros(sizes.sum(), int)
    for start, skip in zip(starts, context):
        seen[start + skip : min(start + attention.WINDOW, ends[text[start]])] += 1
    assert (seen == 1).all()


def test_word_hashes_ignore_chunks_and_case():
    texts = ["Ab cd", "", None, " ab\tCD ", "cd ab", "é É"]
    alone = [arrays.words(arrays.texts_of(pa.array([t], pa.string()))).hashes.tolist() for t in texts]
    together = arrays.words(arrays.texts_of(pa.array(texts)))
    assert alone == [h.tolist() for h in np.split(together.hashes, together.bounds[1:-1])]
    assert alone[0] == alone[3] == alone[4][::-1] and alone[5][0] != alone[5][1]


def test_grades_separate_held_out_quality(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = jobs.document_grades(spark, tables).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.expected_grade for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > np.mean(bad) + 0.5


def test_pipeline_keeps_columns(spark, odd, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_dir}/sf0.001")
        assert kept.columns == docs.columns and kept.count() > 0, name


def test_pipeline_filters_rows_without_an_id(spark, data_dir):
    import corpus_pipeline

    tables = f"{data_dir}/sf0.001"
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("length(text) > 40").first().text
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(None, f"x {item} y"), (1, item), (5, text), (5, text), (None, text), (7, text + " end"), (None, other), (None, other), (8, "c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, tables)
    assert clean.count() == len(rows) - 2
    kept = corpus_pipeline.keep_one_of_each_group(spark, clean, tables)
    assert {tuple(r) for r in kept.collect()} == {(5, text), (None, other), (8, "c d")} and kept.count() == 3
