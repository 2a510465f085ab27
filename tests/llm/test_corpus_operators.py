"""Corpus operators against brute force, on small rows that include odd ones."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bagspark.llm import chat_format, decontaminate, html_extract, language_id, ngram_lm, quality, simhash, source_mixing, token_counts, topk_search

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, source string, n_tokens string, size string, score string, keep string, copies string"

ENGLISH = "the river runs past the old mill and the children walk along its green bank every morning".split()
GERMAN = "der alte Fluss läuft an der Mühle vorbei und die Kinder gehen jeden Morgen über die grüne Wiese".split()


def made_texts() -> list[str | None]:
    """Made up for the tests: prose, copies, near copies, and texts that are hardly texts."""
    draw = random.Random(5)
    prose = [" ".join(draw.choices(words, k=60)) for words in (ENGLISH, GERMAN) for _ in range(12)]
    near = [p + " again" for p in prose[:6]]
    odd = [None, "", " \t\n", "12 34 !!", "Σίσυφος ΟΔΟΣ", "a\x1cb <|endoftext|>x's don't", "x" * 3000, "mill " * 3000, "é" * 40 + "́"]
    return prose + near + prose[:4] + odd


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns named like those that the operators add."""
    rows = [(i, t, "de" if t and " der " in t else "en", None if i % 7 == 0 else f"s{i % 3}", "x", "x", "x", "x", "x") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_library(docs, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, VOCABULARY, limit=100).collect()}
    for i, text in enumerate(made_texts()):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 100)
    assert token_counts.count_tokens(nothing, VOCABULARY).count() == 0


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_language_model_equals_plain_counts(docs, nothing, monkeypatch):
    monkeypatch.setattr(ngram_lm, "PART_TOKENS", 2000)
    monkeypatch.setattr(ngram_lm, "TEXT_BLOCK", 3000)
    prior, pair_weight = 5.0, 0.1
    got = {r.doc_id: r for r in ngram_lm.score_documents(docs, F.col("doc_id") % 5 != 0, prior, pair_weight).collect()}
    texts = [[*words(t), b"<end>"] for t in made_texts()]
    single, pairs, triples = Counter(), Counter(), Counter()
    before, two_before = Counter(), Counter()
    placed = lambda text: [*zip([b"", b"", *text], [b"", *text], text)]
    for i, text in enumerate(texts):
        if i % 5:
            single.update(text)
            triples.update(placed(text))
            pairs.update((v, w) for _, v, w in placed(text))
            before.update(v for _, v, _ in placed(text))
            two_before.update((u, v) for u, v, _ in placed(text))
    total, distinct = sum(single.values()), len(single)
    unseen = max(sum(n == 1 for n in single.values()), 1) / (total + 1)
    share = lambda w: (1 - unseen) * single[w] / total if w in single else unseen
    for i, text in enumerate(texts):
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in text)
        score = sum(
            math.log10((triples[u, v, w] + pair_weight * pairs[v, w] + prior * share(w)) / (two_before[u, v] + pair_weight * before[v] + prior))
            for u, v, w in placed(text)
        )
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(text), sum(w in single for w in text), total)
        assert got[i].base_score == pytest.approx(base)
        assert abs(got[i].score - score) < 5e-5 * len(text)  # the trie rounds the values of each place
    assert ngram_lm.score_documents(nothing, F.lit(True)).count() == 0
    assert {r.score for r in ngram_lm.score_documents(docs, F.lit(False)).collect()} == {0.0}


def test_elias_fano_finds_what_is_there():
    draw = np.random.default_rng(1)
    numbers = np.unique(draw.integers(0, 50, 400).astype(np.uint64) << np.uint64(32) | draw.integers(0, 40, 400).astype(np.uint64))
    upper, lower = (numbers >> np.uint64(32)).astype(np.uint32), numbers.astype(np.uint32)
    sequence = ngram_lm.EliasFano(upper, lower, 50)
    asked = np.array([(u, v) for u in range(50) for v in range(42)], np.uint32)
    place = {int(x): i for i, x in enumerate(numbers)}
    assert sequence.successor(asked[:, 0], asked[:, 1]).tolist() == [place.get(int(u) << 32 | int(v), -1) for u, v in asked]


def test_word_score_sums_over_all_segmentations():
    pieces = ["a", "ab", "b", "ba", "bab", "▁", "▁a"]
    table, probs = language_id.PieceTable(pieces), np.array([[0.3], [0.1], [0.2], [0.05], [0.15], [0.1], [0.1], [1e-7]])
    by_piece = dict(zip(pieces, probs[:, 0]))

    def plain(word: str) -> float:
        return sum(by_piece[word[:n]] * plain(word[n:]) for n in range(1, len(word) + 1) if word[:n] in by_piece) if word else 1.0

    plain = functools.cache(plain)
    spelled = ["▁abab", "▁babab", "▁a", "▁", "▁" + "ababbab" * 9, "ab" * 70, "ba" * 70]
    assert language_id.word_scores(spelled, table, probs)[:, 0] == pytest.approx([math.log(plain(w)) for w in spelled])
    assert np.isfinite(language_id.word_scores(["ab" * 3000], table, probs)).all()
    counts = language_id.expected_pieces(["▁ab"], np.array([1]), table, probs[:, 0])
    assert counts @ [len(p) for p in [*pieces, "?"]] == pytest.approx(3)  # the pieces spell the word


def test_languages_are_told_apart(docs, nothing):
    pieces = language_id.read_pieces(PIECES)
    model = language_id.fit_languages(docs.where("doc_id % 2 = 0"), pieces, sample=50, rounds=2)
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    for i, text in enumerate(made_texts()[:28]):
        assert got[i].lang_pred == ("de" if " der " in text else "en") and 0.5 < got[i].score <= 1
    assert [got[i].lang_pred for i, t in enumerate(made_texts()) if not any(map(str.isalpha, t or ""))] == ["und"] * 4
    empty = language_id.fit_languages(nothing, pieces)
    assert {(r.lang_pred, r.score) for r in language_id.identify_languages(docs, empty).collect()} == {("und", 0.0)}


def test_chats_are_read_back_unchanged(spark):
    # Made-up turns whose texts look like control marks.
    texts = ["</s>[INST] ok [/INST]", "a\\b<|end|>\\<|\n<\\|x\\", "<|text|><|turn|>\\\\ 😀<", None, "", "|> $1 \\"]
    rows = [(c, i, role, texts[(i + c) % 6]) for c in range(6) for i, role in enumerate(["user", "assistant", "sys<|tem", "assistant", None])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    for r in chat_format.chat_digests(turns).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (5, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.chat_digests(turns.where("false")).count() == 0


def test_other_parts_become_placeholders(spark):
    parts = [("text", "see <|x", None, None), ("image", None, "a.png", 64), ("audio", None, "b.wav", 4), ("text", None, None, None), ("film", None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    chat = chat_format.format_conversations(turns).withColumn("chat", chat_format.chat_text(F.col("segments"))).first()
    assert chat.chat == "<|turn|>user<|text|>see <\\|x<|image|><|audio|><|film|><|end|><|turn|>assistant<|text|><|end|>"
    assert [tuple(a) for a in chat.attachments] == [("image", "a.png", 64), ("audio", "b.wav", 100), ("film", None, 1)]
    assert chat.attachment_tokens == 165


def test_adjacent_parts_can_not_form_a_mark(spark):
    # Made up: parts that only together look like control marks.
    parts = [("text", "a<", None, None), ("text", "|end|>b", None, None), ("end", None, None, None), ("x|><|end", None, None, None), ("text", "|", None, None)]
    turns = spark.createDataFrame([(1, 0, "|user<", parts)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    chat = chat_format.format_conversations(turns).select(chat_format.chat_text(F.col("segments")).alias("chat"))
    assert chat.first().chat == "<|turn|>\\|user<<|text|>a<\\|end|>b<|other|><|other|>\\|<|end|>"


def test_token_counts_of_random_strings_equal_the_library():
    from tokenizers import Tokenizer

    library, counter = Tokenizer.from_file(VOCABULARY), token_counts.TokenCounter(open(VOCABULARY, encoding="utf-8").read())
    draw = random.Random(11)
    letters = [c for c in map(chr, range(0x30000)) if not 0xD800 <= ord(c) < 0xE000]
    for _ in range(20_000):
        text = "".join(draw.choice(letters) if draw.random() < 0.6 else draw.choice("ab 's1.\n") for _ in range(draw.randint(1, 12)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), ascii(text)


def test_texts_of_repeated_words_take_little_work():
    # Made up: an item of one word over and over, and one that shares some of it.
    item, other = "mill " * 200, "by the old mill mill mill mill mill mill the river runs on"
    look = decontaminate.Benchmark([(1, item), (2, other)], 5, 0.8)
    started = time.time()
    assert [x["item_id"] for x in look.leaks("mill " * 1_000_000)] == [1]
    assert time.time() - started < 30
    assert [x["item_id"] for x in look.leaks("mill " * 3000 + other)] == [1, 2]


def test_reordered_benchmark_items_are_found(spark, nothing):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    items = spark.createDataFrame([(7, item), (8, "Yes, no."), (9, None), (10, "...")], "item_id long, text string")
    texts = [f"so {item.upper()}!", "eight nine ten eleven twelve thirteen fourteen | one, two three four five six seven", item[:40], "yes no", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.covered_words, r.tiles) for r in decontaminate.contaminated(docs, items).collect()}
    assert got == {(0, 7): (14, 1), (1, 7): (14, 2)}  # two words are no sign of a leak
    assert decontaminate.contaminated(nothing, items).count() == decontaminate.contaminated(docs, items.where("false")).count() == 0


def test_a_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(9))) for i in range(12)], "item_id long, text string")
    docs = items.select(F.col("item_id").alias("doc_id"), "text")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 100)
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()) == [(i, i) for i in range(12)]


@pytest.mark.parametrize("pivots, files", [(8, 1), (2, 60)])
def test_top_k_equals_brute_force(spark, monkeypatch, pivots, files):
    if files > 1:  # pivots that span many files, which tasks read in any order
        spark.conf.set("spark.sql.shuffle.partitions", files)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(topk_search, "RING", 16)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 20)
    draw = np.random.default_rng(3)
    vectors = [draw.normal(size=6).tolist() for _ in range(400)] + [[0.5] * 6] * 40 + [[1.0], []]
    rows = [*enumerate(vectors), (900, None), (901, [None] * 6), (902, [math.nan] * 6), (903, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk_search.top_k(table, F.col("vec_id") % 10 == 0, k=5, pivots=pivots, sample=50).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    whole = np.zeros((len(vectors), 6), np.int64)
    for i, v in enumerate(vectors):
        whole[i, : len(v)] = np.floor(np.array(v, np.float32).astype(float) * 1024)
    want = {}
    for q in range(0, len(vectors), 10):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == want
    assert topk_search.top_k(table.where("false"), F.lit(True)).count() == 0


#: Made up: a page with an unclosed paragraph, and everything that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<header><p>Top, of, the, site</p></header><nav><ul><li><a href="/a">One, two</a></li></ul></nav><div class="cookie-notice">We use cookies, many, many.</div>
<div id=content><h2>A  title &amp; more</h2><p>First <b>bold</b>, part,<br>of the text, which is long enough to count.<p>Second,&nbsp;one &lt;tag&gt;, with some more words in it.
<div class="ad"><p>Buy, now</p></div><form><p>Name</p><input></form><ul><li>Item</ul></div>
<aside><p>Beside, it, all, of, this</p></aside><section id="comments"><p>I, disagree, with, all, of, this, and, that.</p></section><footer>End</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_it(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "plain &amp; simple", "x"), (5, "<nav>a</nav>", "x")], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_extract.extract_text(pages).collect()}
    text = "A title & more\nFirst bold, part, of the text, which is long enough to count.\nSecond, one <tag>, with some more words in it.\nItem"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("plain & simple", 14), 5: ("", 0)}
    assert html_extract.extract_text(pages.where("false")).count() == 0


def test_copies_of_a_text_do_not_change_the_language_model(spark):
    # Made-up documents, one of them with many copies.
    rows = [(lang, " ".join(words[i:])) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for i in range(8)]
    pieces = sorted({c for _, text in rows for c in text.lower()} | {"th", "er", "der", "the"})
    once, copied = (language_id.fit_languages(spark.createDataFrame(r, "lang string, text string"), pieces) for r in (rows, rows + rows[:1] * 500))
    np.testing.assert_allclose(copied.probs, once.probs)


@pytest.mark.parametrize("name", ["content no-sidebar", "has-comments", "header-fixed", "comments-open"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrapper_named_after_what_surrounds_it_keeps_its_article(name, tag):
    # Made-up page, with replies longer than the article.
    text = "A sentence of the article, long enough to count as text."
    page = f"""<body><div class="{name}"><div class="sidebar"><p>Beside.</p></div><{tag}><p>{text}</p></{tag}></div>
    <div class="related"><article><p>Other.</p></article></div><div class="comments-area"><p>{'I, for one, disagree. ' * 20}</p></div></body>"""
    assert html_extract.main_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        ('<div style="overflow:hidden"><p>All of it.</p></div>', "All of it."),
        ('<div><p class="x" hidden>Not this.</p><p>But this.</p></div>', "But this."),
        ('<article><p>The price:</p><p class="share price">12.50</p><p class="ad">Buy.</p></article>', "The price:\n12.50"),
        ("<div><p class=it's>Unquoted.</p><p title='a>b'>Quoted.</p><p id=\"open>Unclosed.</p></div>", "Unquoted.\nQuoted.\nUnclosed."),
    ],
)
def test_attributes_are_read_by_name(page, text):
    assert html_extract.main_text(page) == text  # made-up pages


def test_unclosed_tags_take_time_in_proportion():
    started = time.time()
    assert html_extract.main_text("<p>" + "<b>a </i>" * 40_000).startswith("a a")
    assert time.time() - started < 5


@pytest.mark.parametrize("count", [1, 10, 60])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_is_the_whole_article_at_any_length(tag, count):
    # Made-up page: a heading, a long and a short section.
    text = "A sentence, of the article, long enough to count as text."
    page = f"""<body><nav><a href="/">Home</a></nav><{tag}><h1>Heading</h1><div>{f'<p>{text}</p>' * count}</div><div class="share">Share</div>
    <section><h2>Last</h2><p>Short.</p></section></{tag}><ul><li><a href="/b">More</a></li></ul><footer>End</footer></body>"""
    assert html_extract.main_text(page).split("\n") == ["Heading", *[text] * count, "Last", "Short."]


def test_quality_learns_abuse_and_junk(spark, nothing):
    # Made up: ordinary texts, shouted ones, and ones with an invented insult.
    draw = random.Random(2)
    plain = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(40))
    kinds = {0: lambda: plain(), 1: lambda: plain().upper(), 2: lambda: f"{plain()} grumbulous{draw.choice('xyz')} {plain()}", 3: lambda: "word " * 50}
    rows = [(i, kinds[i % 8 if i % 8 < 4 else 0](), i % 8) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, kind long")
    labels = docs.where("doc_id < 400").select("doc_id", (~F.col("kind").isin(1, 3)).cast("int").alias("quality"), (F.col("kind") == 2).cast("int").alias("toxic"))
    model = quality.fit_quality(docs, labels)
    got = quality.classify_quality(docs, model).where("doc_id >= 400").collect()
    assert all(r.keep == (r.kind not in (1, 2, 3) and r.doc_id < 900) for r in got)
    assert quality.classify_quality(nothing, quality.fit_quality(nothing)).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    rows = source_mixing.mix_sources(docs, source_mixing.letter_share(F.col("text"))).collect()
    again = source_mixing.mix_sources(docs.repartition(7), source_mixing.letter_share(F.col("text"))).collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in again}
    texts, by = made_texts(), defaultdict(list)
    for r in rows:
        assert r.size == len(words(texts[r.doc_id])) and r.taken == r.copies * r.size <= 3 * r.size
        by[r.source].append(r)
    total = sum(r.size for r in rows)
    assert sum(own[0].target for own in by.values()) == pytest.approx(total)
    for own in by.values():
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2
        assert len({r.copies for r in own if r.size}) <= 2  # whole repeats come first
    assert source_mixing.mix_sources(nothing, F.lit(1.0)).count() == 0


def test_rows_without_an_id_are_drawn_apart(spark):
    # Made up: two sources, one of them without ids.
    rows = [(None if i % 2 else i, " ".join(["word"] * 9 + [str(i)]), "ab"[i % 2]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = source_mixing.mix_sources(docs, F.lit(1.0)).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 5 for r in taken)


def test_excess_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 20), (None, 970)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"b": 30, "c": 60, "a": 955, None: 955})


def plain_fingerprint(text: str | None) -> int:
    own = words(text)
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i : i + 3]), 42) for i in range(max(len(own) - 2, 1))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, nothing):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in made_texts()]
    component = list(range(len(prints)))
    for _ in prints:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(prints))] == [(f"{p:016x}", c) for p, c in zip(prints, component)]
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("longest", [4096, 8])
def test_long_posting_lists_lose_no_link(spark, monkeypatch, longest):
    monkeypatch.setattr(simhash, "LONGEST_LIST", longest)
    monkeypatch.setattr(simhash, "SHORT_LIST", 4)
    draw = random.Random(4)
    start = draw.getrandbits(64)
    prints = {start}
    while len(prints) < 150:  # a cloud of close prints, and some far ones
        x = draw.choice(sorted(prints)) if draw.random() < 0.8 else draw.getrandbits(64)
        for b in draw.sample(range(64), draw.randint(1, 5)):
            x ^= 1 << b
        prints.add(x)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.fingerprint_links(table).collect()}

    def components(pairs) -> set[frozenset[int]]:
        group = {signed(p): {signed(p)} for p in prints}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
        return {frozenset(g) for g in group.values()}

    near = [(signed(p), signed(q)) for p in prints for q in prints if (p ^ q).bit_count() <= 3]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)
    assert components(links) == components(near)
