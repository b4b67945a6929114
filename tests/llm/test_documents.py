"""Document operators against brute force on small rows made up for the tests, odd ones included."""

import random
import re

import pyarrow as pa
import pytest

from airshed.llm import contamination, mixing, near_duplicates, quality, toxicity
from airshed.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shared int, node int"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, 0, 1, 2) for i, t, s in rows], SCHEMA)


def prose(draw, n, vocabulary=4000):
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def word_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def joined(nodes, links):
    """Groups of nodes that links connect."""
    group = {x: {x} for x in nodes}
    for a, b in links:
        both = group[a] | group[b]
        group.update(dict.fromkeys(both, both))
    return {frozenset(x) for x in group.values()}


@pytest.fixture(scope="module")
def corpus():
    draw, rows = random.Random(4), []
    for i in range(12):
        words = prose(draw, draw.choice([3, 30, 120])).split()
        for _ in range(8):
            changed = [w if draw.random() > 0.02 else "new" + w for w in words]
            rows.append((len(rows), " ".join(changed), f"s{i % 4}"))
    long_text = prose(draw, 20_000)
    rows += [(900, None, None), (901, "", "s1"), (902, " \t\n", "s1"), (903, long_text, "s2"), (904, long_text, "s2"),
             (None, "no id at all", "s3"), (905, "Ünï cödé", "s3"), (5, rows[5][1], rows[5][2])]
    return rows


def test_near_duplicates_equal_brute_force(spark, corpus):
    sets, parent = [word_shingles(t) for _, t, _ in corpus], list(range(len(corpus)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _, _) in enumerate(corpus):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    want = [(doc, len(sets[i]), least.get(root(i)), doc == least.get(root(i))) for i, (doc, _, _) in enumerate(corpus)]
    got = near_duplicates.near_duplicates(documents(spark, corpus)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    kept = near_duplicates.drop_near_duplicates(documents(spark, corpus))
    assert kept.count() == len({root(i) for i in range(len(corpus))}) and "shared" in kept.columns


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 8 * near_duplicates.CLASS_COST])
def test_pairs_far_from_the_hubs_of_a_crowded_band_are_linked(spark, monkeypatch, block_shingles):
    """Thirty pairs of near copies share half of their text, so the one band holds many of them."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    draw = random.Random(6)
    shared, rows = prose(draw, 400), []
    for i in range(30):
        own = prose(draw, 400)
        rows += [(i, f"{shared} {own} one", "s"), (100 + i, f"{shared} {own} two", "s")]
    found = near_duplicates.near_duplicates(documents(spark, rows), near_duplicates.Similarity(bands=1, band_slots=1))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 100 for i, _, _ in rows}


def test_crowded_band_joins_the_same_classes_as_all_pairs():
    draw, how = random.Random(8), near_duplicates.Similarity()
    for _ in range(60):
        n, common = draw.randint(1, 30), [draw.randrange(1 << 60) for _ in range(30)]
        sets = [{x for x in common if draw.random() < draw.choice([0.5, 0.8, 0.95])} | {draw.randrange(60) for _ in range(draw.randint(1, 8))}
                for _ in range(n)]
        roots, outside = [draw.randint(0, n // 2) for _ in sets], [draw.random() < 0.6 for _ in sets]
        block = pa.table({"root": pa.array(roots, pa.int64()), "outside": outside,
                          "shingles": pa.array([list(x) for x in sets], pa.list_(pa.int64()))})
        every = [(roots[i], roots[j]) for i in range(n) if outside[i] for j in range(n)
                 if 100 * len(sets[i] & sets[j]) >= how.percent * len(sets[i] | sets[j])]
        found = near_duplicates._joining(block, how).to_pydict()
        assert joined(roots, zip(found["a"], found["b"])) == joined(roots, every)


def test_near_duplicates_without_ids(spark):
    draw = random.Random(7)
    first, second, third = (prose(draw, 80) for _ in range(3))
    rows = [(None, first + " one", "s"), (None, first + " two", "s"), (None, second, "s"), (None, second, "s"),
            (7, third + " one", "s"), (None, third + " two", "s")]
    found = near_duplicates.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0)] * 4 + [(0, 7), (7, 7)]
    kept = [r.text for r in near_duplicates.drop_near_duplicates(documents(spark, rows)).collect()]
    assert len(kept) == 3 and {second, third + " one"} < set(kept)


@pytest.mark.parametrize("links_per_task", [1_000_000, 20])
def test_components_with_one_and_many_tasks(spark, links_per_task):
    links = [(i, i + 1) for i in range(50)] + [(100, 90), (90, 95), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long").repartition(8), links_per_task)
    want = {(i, 0) for i in range(51)} | {(100, 90), (90, 90), (95, 90)}
    assert {tuple(r) for r in found.collect()} == want


def brute_hits(text, items, window):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hits, found = split(text), set(), set()
    for item, body in items:
        own = split(body)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hits |= set(range(at, at + size))
                    found |= {item} - {None}
    return len(words), sorted(hits), sorted(found)


@pytest.mark.parametrize("automaton_words", [500_000, 5])
def test_contamination_equals_brute_force(spark, automaton_words):
    draw = random.Random(8)
    items = [(1, "a b a b a b a b a b a b"), (2, "b a b a c"), (3, "c c"), (4, None), (5, "..."), (None, "b c a a b"), (1, "A b a b!")]
    texts = [None, "", "a b a b a b a b a b a b a b"] + ["-".join(draw.choices("abc", k=60)) for _ in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    limits = contamination.Limits(automaton_words=automaton_words)
    got = {r.doc_id: (r.n_words, r.hits, r["items"]) for r in contamination.contamination(docs, benchmark, limits).collect()}
    assert got == {i: brute_hits(t, items, 10) for i, t in enumerate(texts)}
    none_left = contamination.decontaminate(docs, benchmark, limits)
    assert none_left.columns == docs.columns
    assert contamination.contamination(none_left, benchmark).where("size(hits) > 0").count() == 0
    assert contamination.contamination(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_mixture_meets_targets_and_repeats(spark, corpus):
    docs = documents(spark, corpus)
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(corpus)
    total, targets = sum(r["size"] for r in rows), {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        taken = sum(r["size"] * r.copies for r in own)
        assert abs(taken - target) <= max([1, *(r["size"] for r in own)]) and all(r.copies <= 2 for r in own)
        assert target <= 2 * own[0].source_size == 2 * sum(r["size"] for r in own)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix(docs.repartition(7)).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixture_of_equal_lengths_without_ids(spark):
    rows = [(None, f"word{i % 500} b c", "s") for i in range(1000)] + [(None, "same text here", "t")] * 1000
    docs, how = documents(spark, rows), mixing.Mixture(weights=(1, 1))
    for found in (mixing.mix(docs, how), mixing.mixed_documents(docs, how)):
        taken = {r.source: r.copies for r in found.groupBy("source").sum("copies").withColumnRenamed("sum(copies)", "copies").collect()}
        assert taken == {"s": 1500, "t": 1500}


def test_knapsack_reaches_exact_sums():
    import numpy as np
    lengths, counts = np.array([3, 7, 11]), np.array([4, 2, 5])
    for budget in range(81):
        sums = {3 * a + 7 * b + 11 * c for a in range(5) for b in range(3) for c in range(6)}
        taken = mixing._knapsack(lengths, counts, budget)
        assert (taken <= counts).all() and int(lengths @ taken) == max(s for s in sums if s <= budget)


def test_lexicon_finds_one_edit_and_no_more():
    lexicon = toxicity.Lexicon({"moron$": True, "scum$": False, "lowei": True})
    want = {"moron": 0, "morron": 1, "mron": 1, "maron": 1, "morons": 1, "marin": None, "scum": 0, "scam": None,
            "loweisch": 0, "lowiisch": 1, "loewsch": None, "": None}
    assert {word: lexicon.edits(word) for word in want} == want


def test_quoted_terms_do_not_condemn_a_text():
    """Sentences made up for the test."""
    lexicon, how = toxicity.Lexicon({"moron$": True}), toxicity.ToxicityModel()
    abuse, quote = "you are such a moron", 'the word "moron" has a long history'
    assert toxicity.score_text(abuse, lexicon, {}, how) >= how.toxic_from > toxicity.score_text(quote, lexicon, {}, how)


@pytest.mark.parametrize("job, label, least", [(toxicity.document_toxicity, "toxic", {0: 0.98, 1: 0.6}),
                                               (quality.document_quality, "quality", {0: 0.8, 1: 0.98})])
def test_classifiers_on_held_out_rows(spark, sf001, job, label, least):
    """Share of rows judged right, for each class by itself."""
    scored = job(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    for y, share in least.items():
        own = [r.predicted == y for r in rows if r[label] == y]
        assert sum(own) >= share * len(own) > 0
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_scores_of_odd_texts_without_labels(spark):
    docs = documents(spark, [(1, None, "s"), (2, "", "s"), (3, "fine words " * 20_000, "s"), (3, "x", None)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 4
    judge = quality.quality_of(quality.train(docs, labels, quality.FOLD))
    assert docs.where(judge("text").between(0, 1)).count() == 4
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == quality.drop_poor(docs.limit(0), labels).count() == 0


def test_stages_return_input_columns_unchanged(spark):
    """Extra columns named like those that the operators work with."""
    names = ["toxicity", "quality", "score", "predicted", "same_row", "kept_row", "row_key", "document", "kept", "copies", "Mix_draw",
             "mix_plan", "taken_draw", "draw", "most", "fewest", "more", "hits", "items", "node", "y", "a", "b"]
    draw = random.Random(2)
    docs = documents(spark, [(i, prose(draw, 90), "s") for i in range(6)])
    docs = docs.drop("node", "shared").selectExpr("*", *(f"{i} + doc_id as {name}" for i, name in enumerate(names)))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    want = sorted(docs.collect())
    assert sorted(toxicity.drop_toxic(docs, labels).collect()) == want
    assert sorted(near_duplicates.drop_near_duplicates(docs).collect()) == want
    assert sorted(contamination.decontaminate(docs, benchmark).collect()) == want
    poor = quality.drop_poor(docs, labels)
    assert poor.columns == docs.columns and set(poor.collect()) <= set(want)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "copies_"] and set(mixed.drop("copies_").collect()) <= set(want)


def test_sources_share_words_by_weight(spark):
    """Three equal sources weigh 3, 1 and 2 and share 150 % of all words; the first is held at twice its size."""
    docs = documents(spark, [(i, "one two three four", f"s{i % 3}") for i in range(300)])
    targets = {r.source: r.target for r in mixing.mix(docs).collect()}
    assert targets == pytest.approx({"s0": 800, "s1": 1000 / 3, "s2": 2000 / 3})
