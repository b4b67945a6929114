"""Quality rules, spelling variants and token alignment against brute force on small rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from airshed.llm import quality_rules, spelling, token_alignment, token_files

SCHEMA = "doc_id long, text string, words int, n int, windows string, kept string"


def documents(spark, texts):
    """Texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_rule_measures_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", " \t\n\x0b", "one", "a b", "a a a a a", "ünï x # | <b>\n\nünï x # | <b>\r\n", "w " * 30_000]
    texts += ["".join(draw.choice(["the ", "of\n", "x ", "# ", "long ", "\n"]) for _ in range(n)) for n in (5, 60, 400, 400)]
    found = quality_rules.judge(documents(spark, texts))
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        r, want = rows[i], counted(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0]) and not (r.base_failed and r.kept)
    # A filter on a result column must not multiply the work per word.
    assert found.where("not base_failed").count() == sum(not r.base_failed for r in rows.values())
    assert quality_rules.judge(documents(spark, texts).limit(0)).count() == 0


def test_each_rule_rejects_its_own_kind(spark):
    draw = random.Random(5)
    plain = " ".join(draw.choice(["the", "of", "and", *3 * [f"word{draw.randrange(999)}"]]) for _ in range(200))
    kinds = {"plain": plain, "symbols": plain.replace(" ", " | "), "no stop words": re.sub(r"\b(the|of|and)\b", "zebra", plain),
             "long words": re.sub(r"\bword", "word" * 12, plain), "repeated lines": "\n".join(f"{w}\nsame" for w in plain.split())}
    kept = {r.doc_id for r in quality_rules.judge(documents(spark, kinds.values())).where("kept").collect()}
    assert kept == {0}


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(9)
    words = {"".join(draw.choices("abé", k=draw.randrange(4, 8))): draw.choice([5, 9, 30, 30, 200, 2000]) for _ in range(150)}
    long = "b" * 40
    words |= {long: 9, long + "a": 50, long[:-1]: 9, "c" * 5000: 7, "c" * 3 + "b" * 40: 6, "÷abcde": 5}
    table = spark.createDataFrame([(w, n, "extra") for w, n in words.items()], "word string, n long, near string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    forms, counts = {}, {}
    for word, n in words.items():
        others = [w for w in words if abs(len(w) - len(word)) < 2 and near(w, word)]
        counts[word] = len(others)
        best = min(others, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 5 * n:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    assert got == {w: (forms.get(w), root(w), n, counts[w], words.get(forms.get(w))) for w, n in words.items()}
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "1234 ÀBCDEF-abcdef", "Abcdef " * 20_000, "abcdefg"]
    found = spelling.count_words(spelling.words_of(documents(spark, texts)))
    assert [tuple(r) for r in found.collect()] == [("abcdef", 20_001)]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.Tokenizers(*files, slice_bytes=900, piece_ends=7, chunk_bytes=2000)


# Some of these hold control strings of tokenizers; made up for the test.
TEXTS = [None, "", "a", "Hello, wörld!  Two  spaces\n\n\tand 12345 digits.", "<|endoftext|> </s> <0x0A>", "the cat the cat",
         "a▁b is changed by one tokenizer", "日本語のテキスト 🙂🙂", "x" * 9000, " lead", "nation nationality " * 300, "the cat the cat"]


def test_token_files_equal_the_tokenizers(tokenizers):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(tokenizers.a.decode())
    whole.encode_special_tokens = True
    ours = token_files.byte_level(tokenizers.a)
    for text in TEXTS[1:]:
        assert ours.encode(text) == whole.encode(text, add_special_tokens=False).ids
        assert b"".join(ours.tokens[i] for i in ours.encode(text)) == text.encode()


def test_alignment_equals_brute_force(spark, tokenizers):
    a, b = token_files.byte_level(tokenizers.a), token_files.pieces(tokenizers.b)
    groups, links = {}, {}
    for i, text in enumerate(TEXTS):
        groups[i], links[i], whole = [], [], (" " + (text or "")).encode()
        sides = []
        for tokenizer, ids in ((a, a.encode(" " + (text or ""))), (b, b.encode(text or ""))):
            ends = np.cumsum([len(tokenizer.tokens[t]) for t in ids]).tolist()
            sides.append([(t, end - len(tokenizer.tokens[t]), end) for t, end in zip(ids, ends)])
        if not text or any(b"".join(tokenizer.tokens[t] for t, _, _ in side) != whole for tokenizer, side in zip((a, b), sides)):
            continue
        links[i] = [(s, t) for s, lo, hi in sides[0] for t, low, high in sides[1] if lo < high and low < hi] if len(text) < 9000 else None
        cuts = [0, *sorted({hi for _, _, hi in sides[0]} & {hi for _, _, hi in sides[1]})]
        groups[i] = [tuple([t for t, lo, hi in side if x <= lo and hi <= y] for side in sides) for x, y in zip(cuts, cuts[1:])]
    docs = documents(spark, TEXTS).repartition(3)
    got = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in token_alignment.align(docs, tokenizers).collect()}
    assert got == groups and not groups[6] and len(groups[3]) > 5
    held, best = Counter(), defaultdict(int)
    for i, pairs in links.items():
        held.update(set(pairs or []))
    for (s, _), n in held.items():
        best[s] = max(best[s], n)
    rows = {r.doc_id: r for r in token_alignment.link_statistics(docs.where("doc_id <> 8"), tokenizers).collect()}
    for i, r in rows.items():
        assert (r.n_links, r.n_groups) == (len(links[i]), len(groups[i]))
        assert r.n_best == sum(held[p] == best[p[0]] for p in links[i]) and r.count_sum == sum(held[p] for p in links[i])
    assert rows[5].groups_sha256 == rows[11].groups_sha256 != rows[0].groups_sha256 == ""
    assert token_alignment.link_statistics(docs.limit(0), tokenizers).count() == 0


@pytest.mark.parametrize("piece_ends", [1, 2, 5, 1000])
def test_pieces_of_any_size_give_the_same_overlaps(piece_ends):
    draw = np.random.default_rng(1)
    for _ in range(30):
        a, b = (np.append(np.sort(draw.choice(99, draw.integers(1, 60), replace=False)) + 1, 100) for _ in range(2))
        ends = np.union1d(a, b)
        a_at, b_at = token_alignment.overlaps(a, b, piece_ends)
        assert (a_at == np.searchsorted(a, ends)).all() and (b_at == np.searchsorted(b, ends)).all()
