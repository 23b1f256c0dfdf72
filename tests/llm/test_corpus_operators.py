"""The corpus operators against brute force and exact round trips, on small rows with odd cases."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stockroom.llm import backoff_scores, bpe_lexicon, components, jaccard_join, language, line_quality, packing, piece_counts, pivot_search, token_files, url_filter
from stockroom.llm.common import scratch_path, tokenizer_json
from stockroom.llm.word_encoding import TextEncoder

WORD = re.compile(r"[^\x20\x09-\x0d]+")
# Made up for the tests: odd white space, accents written in two ways, special tokens, long and repeated texts.
TEXTS = [
    None, "", " ", "\n\n", "one", "Two words", "a  b\t c\r\nd ", "J\u030c \u0130 \u212a E\u0301 \u03a3\u0391\u03a3", "x<|endoftext|>y <|startoftext|>",
    "the cat sat on the mat. " * 40, "the cat sat on the mat. " * 40, "w" * 5000, " ".join(f"n{i}" for i in range(3000)) + ".",
    " ".join(f"n{i}" for i in range(3000)) + " more.", "A line.\nA line.\nMenu | Home | About | Help\nAnother good line here, ending well.", "\x85 \xa0 \u3000x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words string").repartition(3)


def by_id(frame):
    rows = {r.doc_id: r for r in frame.collect()}
    assert len(rows) == len(TEXTS)
    return rows


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_by_word_encoding_equals_the_tokenizer(name, keeps_space):
    definition = tokenizer_json(None, name)
    rng = np.random.default_rng(1)
    parts = ["a", "B", "'s", " ", "  ", "\n", "\t", "\r", "é", "J\u030c", "\u0130", "\u03a3", ".", "!!", "7", "\x1d", "\x85", "<|endoftext|>"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice(parts, rng.integers(1, 20))) for _ in range(2000)]
    whole = Tokenizer.from_str(definition)
    assert TextEncoder(definition, keeps_space).encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_packing_covers_each_id_once_with_little_room(docs):
    definition = tokenizer_json(None, "byte_bpe_50k.json")
    whole = Tokenizer.from_str(definition)
    ids = {i: np.array([*whole.encode(t or "").ids, 0], "<u4") for i, t in enumerate(TEXTS)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, definition, capacity=64).collect():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, size in [(pieces[i], len(x)) for i, x in ids.items()] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == size if size else at <= 64
    assert 64 * len(sequences) < 1.03 * sum(map(len, ids.values())) + 3 * 64


def test_pipeline_returns_the_packed_ids(spark, docs):
    whole, found = Tokenizer.from_str(tokenizer_json(None, "byte_bpe_50k.json")), defaultdict(list)
    for r in corpus_pipeline.pack(spark, docs, "").collect():
        found[r.doc_id].append((r.start, bytes(r.ids)))
    for i, t in enumerate(TEXTS):
        assert b"".join(x for _, x in sorted(found[i])) == np.array([*whole.encode(t or "").ids, 0], "<u4").tobytes()


def test_token_files_round_trip(spark, docs):
    definition, folder = tokenizer_json(None, "word_bpe_49k.json"), scratch_path(spark, "test")
    rows = by_id(token_files.read_documents(token_files.write_token_files(docs, folder, definition, length=16), folder))
    at, whole = 0, Tokenizer.from_str(definition)
    for i, t in enumerate(TEXTS):
        ids = np.array([*whole.encode(t or "").ids, 1], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_lexicon_encodes_and_decodes_like_the_tokenizer(docs):
    definition = tokenizer_json(None, "word_bpe_49k.json")
    whole, rows = Tokenizer.from_str(definition), by_id(bpe_lexicon.encode_and_decode(docs, definition))
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for i, t in enumerate(TEXTS):
        ids = whole.encode(t or "", add_special_tokens=False).ids
        decoded = whole.decode(ids, skip_special_tokens=False)
        assert tuple(rows[i])[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(decoded))


def test_frequent_words_come_by_whole_classes(spark):
    text = "a A a a a a a a b b b b c\nc d d e"
    frame = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    assert [sorted(bpe_lexicon.frequent_words(frame, n)) for n in (0, 1, 2, 3, 4, 9)] == [[], ["a"], ["a", "b"], ["a", "b"], ["a", "b", "c", "d"], ["a", "b", "c", "d"]]


def test_lexicon_can_be_sent_again(spark):
    definition = tokenizer_json(None, "word_bpe_49k.json")
    assert len({bpe_lexicon.share_lexicon(spark, ["sent", "twice"], definition) for _ in range(2)}) == 1


def test_lexicon_numbers_words_in_order():
    words = ["a", "ab", "cab", "é", "tab", "tabs", "cabs"]
    lexicon = bpe_lexicon.Lexicon.compile({w: np.array([i]) for i, w in enumerate(words)})
    found = lexicon.find([w.encode() for w in [*words, "", "ca", "tabsy", "x"]])
    assert [int(lexicon.ids[lexicon.first[n]]) for n in found[:7]] == [*range(7)] and found[7:].tolist() == [-1] * 4


def test_piece_counts_equal_longest_match():
    starts, others = [b" a", b" ab", b" abcd", b" "], [b"b", b"c", b"bc", b"cde", b"d", b"e", b"a"]
    counter = piece_counts.PieceCounter(starts, others)

    def greedy(word):
        n, known = 0, starts
        while word:
            piece = max((p for p in known if word.startswith(p)), key=len, default=None)
            if piece is None:
                return 1
            word, n, known = word[len(piece) :], n + 1, others
        return n

    rng = np.random.default_rng(2)
    for _ in range(3000):
        word = b" " + bytes(rng.choice([*b"abcdex"], rng.integers(1, 9), p=[0.19] * 5 + [0.05]).tolist())
        assert counter.count(word) == greedy(word), word


def test_text_measures_and_line_rules(docs):
    rows = {r.row.doc_id: r.judged for r in line_quality.clean_lines(docs).collect()}
    for i, t in enumerate(TEXTS):
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        seen, again = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4)), set()
        for j in range(len(words) - 4):
            if seen[tuple(words[j : j + 5])] > 1:
                again.update(range(j, j + 5))
        symbols = sum(c in "#*$%&|<>" for c in t or "")
        assert tuple(rows[i].base) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again))
    assert rows[14].clean_text == "A line.\nA line.\nAnother good line here, ending well."
    assert rows[12].kept and not rows[9].kept and not rows[0].kept


def test_line_rules(spark):
    good = [
        "Comment allez-vous ?", "Quelle belle journ\u00e9e\u00a0!", 'He called it "done".', "It rose by 5%.", "It costs $5.", "\u00ab Bonjour \u00bb.", "Plain text ends here.", "Well\u2026",
        "\u0e2a\u0e27\u0e31\u0e2a\u0e14\u0e35\u0e04\u0e23\u0e31\u0e1a", "\u0532\u0561\u0580\u0587\u0589", "\u4f60\u597d\u3002", "A long story about how to read more. " * 6,
    ]
    bad = [
        "Home | About | Contact.", "no end", "Buy now!!! Really!!!", "Please read more.", "Tous droits r\u00e9serv\u00e9s.", "Bitte hier klicken.", "Todos los derechos reservados.", "$$$ win $$$.",
    ]
    frame = spark.createDataFrame([(x,) for x in good + bad], "line string")
    assert [r[0] for r in frame.select(line_quality.line_fails(F.col("line"))).collect()] == [False] * len(good) + [True] * len(bad)


def test_addresses_for_arrow():
    places = ["s3a://bucket/a", "s3n://bucket/a", "hdfs://host/s3a://x", "/tmp/s3a"]
    assert [*map(token_files.arrow_address, places)] == ["s3://bucket/a", "s3://bucket/a", "hdfs://host/s3a://x", "/tmp/s3a"]


def test_pipeline_keeps_clean_documents(spark):
    # Made up for the test: documents in two languages with copies, junk and odd rows.
    rng = np.random.default_rng(7)
    words = {"en": "the of and to in that was his with for".split(), "fr": "le les des une dans que pour qui sur est".split()}
    text = lambda x: "\n".join(" ".join(rng.choice(words[x], 12)) + f" {rng.integers(10**9)}." for _ in range(8))
    rows = [(i, text(x), x) for i, x in enumerate(["en", "fr"] * 15)]
    odd = [(100, rows[3][1], "fr"), (101, None, "en"), (102, "", None), (103, "12 34", None), (104, "Home | About\n" * 20, "en"), (105, rows[4][1] + "\nno end", "en")]
    folder = scratch_path(spark, "pipeline-test")
    docs = spark.createDataFrame([(*r, "s", 0, "clash") for r in rows + odd], "doc_id bigint, text string, lang string, source string, n_chars bigint, judged string")
    docs.write.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {*range(30)}
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0


@pytest.mark.parametrize("n, percent, frequent", [(3, 90, 0), (5, 80, 0), (3, 90, 0.7), (5, 80, 1)])
def test_jaccard_groups_equal_brute_force(spark, monkeypatch, n, percent, frequent):
    rng = np.random.default_rng(n)
    if frequent:  # as in a corpus that repeats most of its n-grams, with groups of many blocks
        marked = rng.random(jaccard_join.COUNTERS) < frequent
        monkeypatch.setattr(jaccard_join, "mark_frequent", lambda docs, n: marked)
        monkeypatch.setattr(jaccard_join, "LIST_BLOCK", 8)
        monkeypatch.setattr(jaccard_join, "SET_BLOCK", 700)
    base = [[f"w{x}" for x in rng.integers(0, 4000, size)] for size in (12, 60, 300)]
    texts = [None, "", "Same", "same", "other one"]
    for words in base:  # near copies with a few words changed each
        for _ in range(25):
            own = [*words]
            for at in rng.integers(0, len(own), rng.integers(0, max(2, len(own) // 40))):
                own[at] = f"x{rng.integers(0, 9)}"
            texts.append(" ".join(own))
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[j : j + n]) for j in range(max(1, len(w) - n + 1))} if w else set())
    root = [*range(len(texts))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(frame, n, percent).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_components_of_a_star_chains_and_loops(spark):
    star = [(5, i) for i in range(100, 400)]
    chain = [(i, i + 1) for i in range(1000, 1040)]
    links = [*star, *chain, (1040, 399), (7, 7), (2000, 2001), (2001, 2000)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    want = {n: 5 for n in [5, *range(100, 400), *range(1000, 1041)]} | {2000: 2000, 2001: 2000}
    assert {r.node: r.root for r in found.collect()} == want


@pytest.mark.parametrize("order, block_bytes", [(1, 20_000_000), (2, 20_000_000), (2, 3000), (3, 3000)])
def test_backoff_scores_equal_plain_counts(docs, monkeypatch, order, block_bytes):
    monkeypatch.setattr(backoff_scores, "BLOCK_BYTES", block_bytes)  # 3000 bytes: some twenty blocks share their counts
    rows = by_id(backoff_scores.score_documents(docs, order))
    words = [(t or "").encode().lower().split() for t in TEXTS]
    grams = [Counter(tuple(w[j : j + n]) for n in range(1, order + 1) for j in range(len(w) - n + 1)) for w in words]
    total, size = sum(grams, Counter()), sum(map(len, words))
    for i, w in enumerate(words):
        score = 0.0
        for j in range(len(w)):
            discount = 1.0
            for n in range(min(order, j + 1), 0, -1):
                gram = tuple(w[j - n + 1 : j + 1])
                seen = total[gram] - grams[i][gram]
                if n == 1:
                    share = max(seen, 0.5) / (size - len(w))
                elif seen:
                    share = seen / (total[gram[:-1]] - grams[i][gram[:-1]])
                else:
                    discount *= 0.4
                    continue
                break
            score += math.log(discount * share)
        assert rows[i].n_words == len(w) and math.isclose(rows[i].log_score, score, rel_tol=1e-9, abs_tol=1e-9)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = [[*map(float, rng.normal(size=6))] for _ in range(200)] + [[0.5] * 6] * 8 + [None, [float("nan")] * 6, [None] * 6]
    frame = spark.createDataFrame([*enumerate(vectors)], "vec_id bigint, embedding array<float>")
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in enumerate(vectors[:208])}
    want = set()
    for q in range(0, 208, 10):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in pivot_search.search(frame, F.col("vec_id") % 10 == 0).collect()} == want


def test_search_over_many_small_rings_of_clusters(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "RING_BYTES", 80)  # ten vectors a ring
    monkeypatch.setattr(pivot_search, "OPENED", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 4)) * 3
    vectors = centres[rng.integers(0, 12, 600)] + rng.normal(size=(600, 4)) * 0.05
    vectors[:200] = vectors[0]  # a third of all rows is the same
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 600, 20):
        best = sorted((-int(whole[q] @ x), i) for i, x in enumerate(whole) if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    frame = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id bigint, embedding array<double>")
    assert {tuple(r) for r in pivot_search.search(frame, F.col("vec_id") % 20 == 0).collect()} == want


@pytest.mark.parametrize("size", [1e4, 1e6])
def test_search_is_exact_for_large_components(spark, size):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(150, 4)) * size * rng.choice([1e-6, 0.01, 1], (150, 1))).tolist()
    whole = [[math.floor(256 * x) for x in v] for v in vectors]
    want = set()
    for q in range(0, 150, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in enumerate(whole) if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    frame = spark.createDataFrame([*enumerate(vectors)], "vec_id bigint, embedding array<double>")
    assert {tuple(r) for r in pivot_search.search(frame, F.col("vec_id") % 10 == 0).collect()} == want


def test_search_stops_at_scores_that_do_not_fit(spark):
    frame = spark.createDataFrame([(i, [1e8 * (1 + i), 5e9]) for i in range(3)], "vec_id bigint, embedding array<double>")
    with pytest.raises(Exception, match="more than 64 bits"):
        pivot_search.search(frame, F.lit(True)).collect()


def test_url_rules_equal_direct_matching(spark):
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("a.org", "/x", "block"), url_filter.Rule("b.com", "/", "block")]
    urls = [None, "", "a.org/x", "http://A.org/x1?q", "https://s.a.org/y#x", "ftp://ba.org/x", "http://b.com", "http://b.com/?/", "x://y://b.com/", "http://c.net/"]
    frame = spark.createDataFrame([*enumerate(urls)], "page_id bigint, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(frame, rules).orderBy("page_id").collect()]
    none = ("", "", None, "allow")
    assert found == [
        none, none, none, ("a.org", "/x1", "a.org/x", "block"), ("s.a.org", "/y", "org/", "allow"), ("ba.org", "/x", "org/", "allow"),
        ("b.com", "", None, "allow"), ("b.com", "/", "b.com/", "block"), ("y:", "//b.com/", None, "allow"), ("c.net", "/", None, "allow"),
    ]


def test_language_on_held_out_documents(spark, sf001, docs):
    corpus = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = language.train(corpus, ~held_out)
    found = language.identify(corpus.where(held_out), model).join(corpus.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    odd = by_id(language.identify(docs, model))
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0.0) for i in range(4))


def test_language_of_text_without_spaces(spark):
    # Made up for the test: letters in random order from a few that each language uses.
    rng = np.random.default_rng(4)
    letters = {"zh": "的一是不了人我在有他这中大来上国", "ja": "のはをにがでとた日本語学生私", "th": "กขคงจชซดตถทนบปผพ", "en": "etaoinshrdlu"}
    draw = lambda lang, n: "".join(rng.choice([*letters[lang]], n))
    learned = [(i, " ".join(draw(lang, 6 if lang == "en" else 300) for _ in range(40)), lang) for i, lang in enumerate([*letters] * 5)]
    model = language.train(spark.createDataFrame(learned, "doc_id bigint, text string, lang string"))
    english = " ".join(draw("en", 6) for _ in range(3))
    texts = {
        f"{english} {draw('zh', 1000)}": ["en", "zh"], f"Saturn{draw('zh', 300)}": ["zh"], f"{draw('th', 200)} {english}": ["th", "en"],
        draw("zh", 200) + draw("ja", 300): ["zh", "ja"], f"{english} {'ж' * 1000}": ["en"], "ж" * 1000: [],
    }
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    rows = [r for r in language.identify(frame, model).orderBy("doc_id").collect()]
    assert [[s.lang for s in r.spans] for r in rows] == [*texts.values()]
    assert [r.lang_pred for r in rows] == ["zh", "zh", "th", "ja", "en", "en"]  # letters of no learned script: the first language, score 0
    assert [(s.start, s.n_words) for s in rows[0].spans + rows[3].spans] == [(0, 3), (3, 1), (0, 1), (0, 1)]
    assert all(r.score > 0.5 for r in rows[:4]) and rows[4].score < 0.1 and rows[5].score == 0


def test_language_path_is_the_best_of_all():
    rng = np.random.default_rng(9)
    for _ in range(300):
        n, scores = int(rng.integers(1, 7)), None
        scores = np.maximum(rng.normal(-2, 4, (n, 3)), language.WORST_PIECE).astype(np.float32)
        value = lambda path: sum(float(scores[i, x]) for i, x in enumerate(path)) - 3.0 * sum(a != b for a, b in zip(path, path[1:]))
        assert math.isclose(value(language.best_path(scores, 3.0).tolist()), max(map(value, itertools.product(range(3), repeat=n))), rel_tol=1e-6, abs_tol=1e-6)


def test_words_are_cut_alike_in_training_and_labelling():
    rng = np.random.default_rng(6)  # made up for the test: words of mixed scripts
    words = ["".join(rng.choice([*"abéßжя中文のがกขأب한글ქართ𠀀"], rng.integers(1, 9)).repeat(rng.integers(1, 80))) for _ in range(500)]
    codes, word, start = language.cut_words(words)
    found = [[] for _ in words]
    for a, b in zip(start, [*start[1:], len(codes)]):
        found[word[a]].append("".join(map(chr, codes[a:b])))
    assert found == [re.findall(language.PIECE, w) for w in words]


def test_rare_languages_are_learned(spark, monkeypatch):
    # Made up for the test: random letters, one Greek and one Russian document among many English ones.
    monkeypatch.setattr(language, "LEAST_SHARE", 0.001)
    rng = np.random.default_rng(5)
    letters = {"en": "etaoinshrdlu", "el": "αοιετσνη", "ru": "оеаинтср"}
    text = lambda lang: " ".join("".join(rng.choice([*letters[lang]], 5)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en"] * 300 + ["el", "ru"])]
    model = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample=20)
    found = language.identify(spark.createDataFrame([(i, text(x)) for i, x in enumerate(letters)], "doc_id bigint, text string"), model)
    assert [(r.lang_pred, r.score > 0.9) for r in found.orderBy("doc_id").collect()] == [("en", True), ("el", True), ("ru", True)]


def test_empty_table(spark, docs):
    none, word = docs.where("false"), tokenizer_json(None, "word_bpe_49k.json")
    folder = scratch_path(spark, "test")
    for frame in (
        packing.pack_documents(none, tokenizer_json(None, "byte_bpe_50k.json")), bpe_lexicon.encode_and_decode(none, word), backoff_scores.score_documents(none),
        token_files.read_documents(token_files.write_token_files(none, folder, word), folder), jaccard_join.link_documents(none), line_quality.clean_lines(none),
        language.identify(none, language.train(none)), pivot_search.search(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)),
    ):
        assert frame.collect() == []
