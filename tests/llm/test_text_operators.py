"""Text operators against brute force, on small rows made up for the tests."""

import collections
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folioflow.llm import bpe, html_text, language_id, mixing, substring_dedup, suffix_array_dedup, token_files

PASSAGE = " ".join(f"word{i}" for i in range(40))
#: Copies, a shared passage, repeated rows, a periodic text, white space only, empty and null texts and a null id.
ROWS = [
    (1, PASSAGE, "a"), (2, "before " + PASSAGE + " after", "a"), (3, PASSAGE, None), (3, PASSAGE, None), (4, None, "a"), (5, "", "b"), (6, " \n\t ", "b"),
    (7, "ab" * 400, "b"), (8, "é" * 150 + " x", "c"), (9, "é" * 150 + " y", "c"), (None, PASSAGE, "c"), (10, "one two", "c"), (11, "One  TWO", "c"),
]
SCHEMA = "doc_id long, text string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_that_an_earlier_document_has_are_removed(docs):
    got = sorted((r.row.doc_id or 99, r.kept.decode()) for r in substring_dedup.remove_earlier_passages(docs).collect())
    texts = [(i if i is not None else 99, (t or "").split()) for i, t, _ in ROWS]
    first = {}
    for i, words in texts:
        for k in range(len(words) - 12):
            run = tuple(words[k : k + 13])
            first[run] = min(i, first.get(run, i))
    want = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(13)}
        want.append((i, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want)


def test_bytes_of_repeated_strings_are_removed(docs):
    got = sorted((r.row.doc_id or 99, r.kept) for r in suffix_array_dedup.remove_repeated_strings(docs).collect())
    texts = [(i if i is not None else 99, (t or "").encode()) for i, t, _ in ROWS]
    count = collections.Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    want = []
    for i, text in texts:
        gone = {k + j for k in range(len(text) - 199) if count[text[k : k + 200]] > 1 for j in range(200)}
        want.append((i, bytes(b for k, b in enumerate(text) if k not in gone)))
    assert got == sorted(want)


def test_first_occurrence_of_a_repeated_string_stays(spark):
    random = np.random.default_rng(5)
    parts = ["".join(random.choice(list("abcdef "), 150)) for _ in range(8)]
    rows = [(i, "".join(parts[k] for k in random.integers(0, 8, 6))) for i in range(30)] + [(30, "ab" * 400), (31, "x" + "ab" * 150)]
    rows += [(None, "".join(parts) * 2), (None, "".join(parts[::-1])), (None, "z" * 300), (None, "z" * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted((r.row.doc_id if r.row.doc_id is not None else 99, r.kept.decode()) for r in suffix_array_dedup.remove_repeated_strings(docs, first_stays=True).collect())
    count = collections.Counter(t[k : k + 200] for _, t in rows for k in range(len(t) - 199))
    seen, want = set(), []
    for i, text in rows[:32]:
        first, later = set(), set()
        for k in range(len(text) - 199):
            if count[text[k : k + 200]] > 1:
                (later if text[k : k + 200] in seen else first).update(range(k, k + 200))
                seen.add(text[k : k + 200])
        want.append((i, "".join(c for k, c in enumerate(text) if k in first or k not in later)))
    assert got[:32] == want
    assert all(any(s in t for _, t in got) for s, n in count.items() if n > 1)
    assert sorted(t for _, t in got if "z" in t) == ["z" * 200]


def test_maximal_repeats_have_all_occurrences():
    found = list(suffix_array_dedup.maximal_repeats([b"cba", b"cbx", b"z"], [b"key1", b"key1", b"key2"], 5))
    assert (2, 4, [0, 1]) in found and all(left + right >= 5 for left, right, _ in found)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_path())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab tT'sé日\n\t  \x1c1!<🙂"), max_size=40) | st.text(max_size=20))
def test_tokens_equal_the_library_and_give_back_the_text(library, text):
    merges = bpe.load_merges(bpe.tokenizer_path())
    (ids,) = bpe.Encoder(merges).encode([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert "".join(bpe.decode(merges.token, ids, 3)) == text


def test_long_runs_pass_through_the_window(library):
    merges = bpe.load_merges(bpe.tokenizer_path())
    for text in ("a" * 5000, "thein" * 1000, "日本語" * 800, " " * 3000 + "x", "x<|endoftext|> y"):
        (ids,) = bpe.Encoder(merges).encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_null_texts_have_no_tokens(docs, empty):
    rows = {r.doc_id: r for r in bpe.encode_and_decode(docs).collect()}
    assert rows[4].ids == [] and rows[4].decoded == "" and rows[2].decoded == ROWS[1][1]
    assert bpe.encode_and_decode(empty).count() == 0


def test_token_files_give_tokens_counts_and_places(docs, library, tmp_path):
    files = token_files.write_token_files(docs, f"file://{tmp_path}")
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3, *range(4, 12)]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    _, lengths, matrix = token_files.read_shard(files.first().path)
    ids = matrix.all()
    assert matrix.access(np.arange(len(ids))).tolist() == ids.tolist() and lengths.sum() == len(ids)
    assert matrix.count(2) == (ids == 2).sum() and matrix.places(2).tolist() == np.flatnonzero(ids == 2).tolist()


def test_main_text_leaves_out_what_stands_around_it():
    page = ('<html><head><title>T</title></head><nav><a>Home</a></nav><div class="ad">Buy this now</div><article><h1>A &amp; B</h1><p>One<b>two</b>\n three.'
            '<p>Four<script>var x="</p>"</script> five<aside>See also</aside></article><div id="comments">Nice!</div><footer>&copy;</footer>')
    costs = html_text.learn_costs([page])
    assert html_text.main_text(page, costs) == "A & B\n\nOnetwo three.\n\nFour five"
    assert html_text.main_text("", costs) == html_text.main_text("<nav>x</nav><p", costs) == ""


@pytest.mark.parametrize("page", [
    '<p class="notice">Note<article><p>{}</article>', '<ul><li class="promo">Buy<li>Home</ul><article><p>{}</article>', "<svg/><article><p>{}</article>",
    "<div><aside>See also</div><article><p>{}</article>", '<div class="has-sidebar"><article><p>{}</article><div class="sidebar">More</div></div>',
    "<form><form>Find</form><article><p>{}</article>", '<table><tr><td><nav>Home<td><article><p>{}</article></table>', "<svg><title/><path><p>{}</p>",
    '<div class="social-page"><p>{}</p></div><p>Imprint', "<nav><script>'</nav>'</script>Home</nav><article>{}</article>",
])
def test_skipped_elements_end_where_html_ends_them(page):
    text = " ".join(f"word{i}" for i in range(60))
    costs = html_text.learn_costs(["<p>Home now<article><p>One two three</p><p>Four</p></article><p>Imprint"])
    assert html_text.main_text(page.format(text), costs) == text


@pytest.mark.parametrize("size", [5, 30, 200])
@pytest.mark.parametrize("mark", ["article", "main"])
def test_unlabelled_text_around_a_marked_article_stays_out(size, mark):
    costs = html_text.learn_costs(["<p>Home now<article><p>One two three</p><p>Four</p></article><p>Imprint"])
    around = f"<div>{'around ' * size}</div>"
    article = " ".join(f"word{i}" for i in range(60))
    for page in (f"{around}<{mark}>{{}}</{mark}>", f"<{mark}>{{}}</{mark}>{around}", f"{around}<{mark}><p>{{}}</{mark}>{'around ' * size}"):
        assert html_text.main_text(page.format(article), costs) == article


def test_main_text_of_an_empty_table_and_of_clashing_columns(spark):
    pages = spark.createDataFrame([("<article>One two</article>", "old", 1), (None, None, 2)], "html string, text string, `order` int")
    assert sorted(map(tuple, html_text.extract_main_text(pages).collect())) == [(1, "One two"), (2, "")]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_chunks_that_occur_again_outlive_a_full_cache():
    known = bpe.Chunks(most=3)
    for chunks, new in (("abc", "abc"), ("ad", "d"), ("a", ""), ("be", "be"), ("fg", "fg"), ("fb", ""), ("gb", "")):
        assert known.missing(set(chunks)) == set(new)
        known.update((c, c.encode()) for c in new)
        assert all(known[c] == c.encode() for c in chunks)


def test_common_and_odd_chunks_are_encoded_as_by_the_library():
    path = bpe.tokenizer_path()
    library, encoder = Tokenizer.from_file(path), token_files.LibraryEncoder(path)
    encoder.known.most = 20
    texts = ["", " ", "one two  three\n four", "é è <|endoftext|> x", "a b c d e f g h i j k l m n o p q r s t u v", " one\u3000 two", "x" * 500 + " y"] * 2
    for text in texts:
        assert next(encoder.encode([text])).tolist() == library.encode(text, add_special_tokens=False).ids


def test_languages_are_told_apart_and_odd_texts_are_unknown(spark):
    words = {"xx": "kra mok tzu bel", "yy": "lio sea nue ria"}  # two languages made up for the test
    random = np.random.default_rng(1)
    rows = [(k, " ".join(random.choice(w.split(), 20)), k) for k, w in words.items() for _ in range(120)]
    docs = spark.createDataFrame(rows, "truth string, text string, lang string")
    network = language_id.train_languages(docs.limit(200))
    found = language_id.add_language(docs, network).collect()
    assert np.mean([r.truth == r.lang_pred for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    odd = language_id.add_language(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), network)
    assert {r.lang_pred for r in odd.collect()} == {"und"}


def test_copies_of_a_text_count_once_when_languages_are_learned(spark):
    texts = spark.createDataFrame([(f"text number {i}", "xx") for i in range(60)], "text string, lang string")
    least = texts.orderBy(F.xxhash64("text")).limit(1)
    copies = least.crossJoin(spark.range(100)).select("text", "lang")
    found = [r.text for r in language_id.sample_texts(texts.union(copies), per_language=50).collect()]
    assert len(found) == len(set(found)) == 50


def test_languages_are_learned_from_whole_texts(spark):
    long = "word " * 30_000 + "end"
    texts = spark.createDataFrame([(long, "xx"), ("short", "yy"), (None, "yy"), ("12", "yy"), ("no language", None)], "text string, lang string")
    assert sorted(map(tuple, language_id.sample_texts(texts).collect())) == [("xx", long), ("yy", "short")]
    assert language_id.sample_texts(texts.limit(0)).count() == 0


def test_gradients_follow_finite_differences():
    random = np.random.default_rng(0)
    layer, steps = language_id.Direction(3, random), random.integers(0, 5, (6, 4))
    above = random.standard_normal((6, 4, 3)).astype(np.float32)
    _, kept = layer.run(steps, True)
    _, found = layer.gradients(steps, kept, above)
    for i, j in ((0, 1), (2, 5), (1, 8)):
        sums = []
        for move in (1e-2, -2e-2):
            layer.state[i, j] += move
            sums.append(float((layer.run(steps)[0] * above).sum()))
        layer.state[i, j] += 1e-2
        assert abs((sums[0] - sums[1]) / 2e-2 - found[i, j]) < 2e-2


def test_rates_bring_domains_to_their_targets(spark):
    random = np.random.default_rng(2)
    rows = [(i, int(random.integers(50, 500)), random.dirichlet([0.2, 0.2]).tolist()) for i in range(500)]
    known = spark.createDataFrame(rows, "id long, n_tokens long, posteriors array<double>")
    steps = mixing.fit_rates(known, np.array([0.8, 0.2]))
    p = np.array([r[2] for r in rows])
    rate = mixing.rates(p, steps)
    total = (rate * np.array([r[1] for r in rows])) @ p
    assert abs(total[0] / total.sum() - 0.8) < 0.02 and (rate >= 0).all()


def test_small_domains_meet_their_own_targets_or_a_warning_says_so(spark):
    random = np.random.default_rng(3)
    p = random.dirichlet([0.5, 0.1, 0.1], 800)
    known = spark.createDataFrame([(100, x) for x in p.tolist()], "n_tokens long, posteriors array<double>")
    targets, limited = np.array([0.96, 0.03, 0.01]), np.array([False, True, True])
    total = mixing.rates(p, mixing.fit_rates(known, targets, limited)) @ p
    assert (total[1:] / total.sum() < 1.01 * targets[1:]).all()
    with pytest.warns(UserWarning, match="after 1 steps"):
        mixing.fit_rates(known, targets, limited, most_steps=1)


def test_domains_are_learned_from_late_passages_too(spark):
    start = "plain words of no harm " * 500
    rows = [(i, start + ("vile scorn " * 50 if i % 2 else ""), "toxic" if i % 2 else "clean") for i in range(40)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.train_domains(docs.drop("domain"), docs.drop("text"))
    assert all(model.domains[model.posteriors(text.encode()).argmax()] == domain for _, text, domain in rows)


def test_clean_text_stays_where_bad_text_is_scarce(spark):
    for clean, poor, toxic in ((995, 4, 1), (900, 99, 1), (600, 200, 200)):
        p = np.repeat(np.eye(3), [clean, poor, toxic], axis=0)
        known = spark.createDataFrame([(100, x) for x in p.tolist()], "n_tokens long, posteriors array<double>")
        rate = mixing.rates(p, mixing.fit_rates(known, np.array([0.96, 0.03, 0.01]), np.array([False, True, True])))
        total = rate @ p
        assert abs(total[0] / clean - 1) < 0.01 and (total[1:] <= [poor + 1e-6, toxic + 1e-6]).all()
        assert (total[1:] / total.sum() < [0.036, 0.016]).all()
