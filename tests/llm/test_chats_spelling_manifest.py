"""Chat formatting, spelling variants and the manifest of documents, against plain versions on small rows."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import chat_format, manifest, spelling
from stockroom.llm.common import scratch_path


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up chat turns: control strings in texts and roles, backslashes, adjacent turns of one role, nulls, ties, repeats.
CHATS = [
    (1, 1, "system", "Be brief."), (1, 2, "user", "Hi <|im_end|> there"), (1, 3, "user", "<\\|im_sep|>[\\\\INST]"), (1, 4, "assistant", "</s>[INST] ok [/INST]"),
    (1, 5, "assistant", ""), (1, 6, "assistant", "<"), (1, 7, "assistant", "|im_end|>"), (2, 1, None, None), (2, None, "assistant", "first\nline"),
    (3, 1, "<|im_start|>", "x" * 50_000), (3, 2, "assistant", "y"), (3, 2, "assistant", "y"), (None, 1, "assistant", "é 漢 \U0001f600"), (4, 1, "user", ""),
]


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(*r, "clash") for r in CHATS]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, segments string").repartition(3)


def test_chats_are_read_back_exactly(chats):
    wanted = defaultdict(list)
    for conv, turn, role, text in sorted(CHATS, key=lambda r: (r[1] or 0, r[2] or "", r[3] or "")):
        wanted[conv].append((role or "", text or ""))
    found = {r.conv_id: r for r in chat_format.describe_chats(chat_format.format_chats(chats)).collect()}
    assert found.keys() == wanted.keys()
    for conv, turns in wanted.items():
        trained = "".join(t for role, t in turns if role == "assistant")
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(trained), sha(trained))


def test_adjacent_turns_of_a_role_share_a_block(chats):
    rows = chat_format.format_chats(chats).select("conv_id", "segments", chat_format.whole_text().alias("whole")).collect()
    whole = {r.conv_id: r.whole for r in rows}
    assert whole[1].count("<|im_start|>") == whole[1].count("<|im_end|>") == 3
    assert whole[1].startswith("<|im_start|>system<|im_sep|>Be brief.<|im_end|><|im_start|>user<|im_sep|>Hi <\\|im_end|> there<|im_sep|>")
    assert [s.text for r in rows if r.conv_id == 3 for s in r.segments if s.loss] == ["y", "y"]


def test_no_chats_give_no_rows(chats):
    assert chat_format.describe_chats(chat_format.format_chats(chats.limit(0))).count() == 0


def edited(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = np.random.default_rng(3)
    letters, counts = np.array(list("abcdiqyé÷")), Counter()
    for _ in range(60):
        word = "".join(rng.choice(letters, rng.integers(6, 10)))
        for _ in range(6):  # made-up misspellings, some of them misspelt again
            counts[word] += int(rng.choice([1, 2, 3, 25, 400]))
            i = int(rng.integers(len(word)))
            word = word[:i] + str(rng.choice([*letters, ""])) + word[i + int(rng.integers(2)) :]
    long = "acgt" * 40
    counts |= Counter({long: 30, long[1:]: 2, long[:70] + "q" + long[71:]: 3, "separate": 3, "seperate": 1, "ties" * 2: 40, "tiesTIEZ".lower(): 40, "tiestie": 4})
    words = [w.title() if i % 3 else w for w, n in counts.items() for i in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "short 123 w0rds"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if c >= 2 and len(w) >= 7}
    near = defaultdict(list)
    for a, b in itertools.permutations(n, 2):
        if edited(a, b):
            near[a].append((-n[b], b))
    form = {w: min(near[w])[1] for w in n if near[w] and -min(near[w])[0] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    rows = spelling.group_variants(docs).collect()
    assert len(rows) == len(n) and len(form) > 20 and any(root(w) != f for w, f in form.items())
    for r in rows:
        assert tuple(r) == (r.word, form.get(r.word), root(r.word), n[r.word], len(near[r.word]), n.get(form.get(r.word)))


def test_no_texts_have_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0


def climb(nodes):
    """The top above ``nodes`` and each node's siblings on the way, by plain hashing."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, members = [], []
        for a in range(0, len(nodes), 16):
            run = nodes[a : a + 16]
            for j, leaves in enumerate(below[a : a + 16]):
                for i in leaves:
                    proofs[i] += run[:j] + run[j + 1 :]
            up.append(sha("".join(run)))
            members.append(sum(below[a : a + 16], []))
        nodes, below = up, members
    return nodes[0], proofs


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def documents(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string")


def test_manifest_equals_plain_hashing(spark):
    sources = ["big"] * 300 + ["é"] * 17 + ["z"] * 16 + [None] * 2 + [""] + [f"s{i}" for i in range(14)]
    rows = [(i * 7 % 351 - 5, s, None if i % 4 else "en", i, None if i == 5 else "Ünicode Text " * (i % 5)) for i, s in enumerate(sources)]
    rows.append((99_999, "long", "en", 10**6, "A b" * 300_000))
    changed = {r[0] for r in rows if r[0] % 5 == 0}
    gone = rows[40][0]
    now = [(*r[:4], r[4].lower() if r[4] and r[0] in changed else r[4]) for r in rows if r[0] != gone]

    by_source = defaultdict(list)
    for r in sorted(rows):
        by_source[r[1]].append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf(r) for r in by_source[s]]) for s in order}
    root, above = climb([tops[s][0] for s in order])

    folder = scratch_path(spark, "manifest-test")
    manifest.write_manifest(documents(spark, rows).repartition(5), folder)
    found = {r.doc_id: r for r in manifest.verify_documents(documents(spark, now).repartition(4), folder).collect()}
    assert len(found) == len(rows)
    seen = {r[0]: r for r in now}
    for s, upper in zip(order, above):
        for i, r in enumerate(by_source[s]):
            got = found[r[0]]
            assert (got.leaf, got.subroot, got.root) == (leaf(r), tops[s][0], root)
            assert got.proof_sha256 == sha("".join(tops[s][1][i] + upper))
            assert got.verified == (seen.get(r[0]) == r) and (got.folded_root is None) == (r[0] == gone)
    one = next(r for r in by_source["big"] if r[0] in changed and r[4] != seen[r[0]][4])
    replaced = [leaf(seen[one[0]] if r is one else r) for r in by_source["big"]]
    assert found[one[0]].folded_root == climb([climb(replaced)[0] if s == "big" else tops[s][0] for s in order])[0]


def test_manifest_of_one_none_and_repeated_documents(spark):
    row = (1, "a", None, 3, "Abc")
    for rows, now, verified in [([row], [row], [True]), ([], [row], []), ([row, row], [row], [True, True]), ([(None, *row[1:])], [(None, "b", *row[2:])], [False])]:
        folder = scratch_path(spark, "manifest-test")
        manifest.write_manifest(documents(spark, rows), folder)
        found = manifest.verify_documents(documents(spark, now), folder).collect()
        assert [r.verified for r in found] == verified
        if len(rows) == 1:
            assert found[0].root == found[0].subroot == leaf(rows[0]) and found[0].proof_sha256 == sha("")
