"""Spelling variants: words one edit apart, found by walking pairs of trie nodes level by level.

The trie of all words is a distributed table of edges.  A node is the letters that
lead to it, so one state stands for all words that begin alike.  A state is a
pair of nodes one edit apart; each level moves both along a shared letter by
joins with the edges.  Where only one word is left below a node, its remaining
letters name the one possible partner, which is looked up among the words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, functions as F

from airshed.llm.tables import settle

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words over this length usually part from all others before it; their deeper letters then need no edges.
SHARED_LETTERS = 32


def words_of(docs: DataFrame) -> DataFrame:
    """Every run of letters of every text, A-Z lower-cased: doc_id and word."""
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(uses: DataFrame, least_letters: int = 6, least_uses: int = 5) -> DataFrame:
    """How often each word is used (``n``), without short and rare words."""
    counted = uses.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_uses)


def _edges(words: DataFrame) -> DataFrame:
    """Edges of the trie below nodes with several words: node, letter, and ``only``, the word below if it is one.

    The edge that ends a word has an empty letter.
    """
    size, start = F.length("word"), F.left("word", F.lit(SHARED_LETTERS))
    long = (words.where(size > SHARED_LETTERS).groupBy(start.alias("start")).agg(F.count("*").alias("alike"))
            .where("alike > 1"))
    depth = F.when((size > SHARED_LETTERS) & F.col("alike").isNull(), SHARED_LETTERS).otherwise(size)
    paths = (words.join(long, (size > SHARED_LETTERS) & (start == F.col("start")), "left")
             .select("word", F.explode(F.sequence(F.lit(0), depth)).alias("at")))
    edges = (paths.groupBy(F.left("word", F.col("at")).alias("node"), F.substring("word", F.col("at") + 1, F.lit(1)).alias("letter"))
             .agg(F.count("*").alias("below"), F.min("word").alias("word")))
    return (edges.withColumn("all", F.sum("below").over(Window.partitionBy("node"))).where(F.col("all") > 1)
            .select("node", "letter", F.when(F.col("below") == 1, F.col("word")).alias("only")))


def _first_states(edges: DataFrame) -> DataFrame:
    """States right after the edit: two letters of one node, or a node and its child by an added letter."""
    child = F.struct(F.concat("node", "letter").alias("node"), "only")
    nodes = edges.where("letter <> ''").groupBy("node").agg(F.sort_array(F.collect_list(child)).alias("children"))
    pairs = nodes.select("node", "children", F.posexplode("children").alias("at", "b"))
    itself = F.struct("node", F.lit(None).cast("string").alias("only"))
    partners = F.concat(F.array(itself), F.slice("children", F.lit(1), F.col("at")))
    return (pairs.select("b", F.explode(partners).alias("a"))
            .select(F.col("a.node").alias("a"), F.col("a.only").alias("a_only"),
                    F.col("b.node").alias("b"), F.col("b.only").alias("b_only")))


def _next_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Move both nodes of each state along every letter that leaves them both."""
    left = edges.select(F.col("node").alias("a"), "letter", F.col("only").alias("a_only"))
    right = edges.select(F.col("node").alias("b"), "letter", F.col("only").alias("b_only"))
    return (states.select("a", "b").join(left, "a").join(right, ["b", "letter"])
            .select(F.concat("a", "letter").alias("a"), "a_only", F.concat("b", "letter").alias("b"), "b_only"))


def _partner(word: Column, node: Column, other: Column) -> Column:
    """What ``word``, whose beginning is ``node``, becomes when it begins with ``other``."""
    return F.concat(other, F.substring(word, F.length(node) + 1, F.length(word)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct values in ``word`` and their count ``n``; the pairs are
    word, n, near and near_n.
    """
    edges = settle(_edges(words))
    states, found = settle(_first_states(edges)), []
    while not states.isEmpty():
        a, b = F.col("a_only"), F.col("b_only")
        found.append(states.where(a.isNotNull() | b.isNotNull()).select(
            F.coalesce(a, b).alias("word"),
            F.when(a.isNotNull(), _partner(a, F.col("a"), F.col("b"))).otherwise(_partner(b, F.col("b"), F.col("a"))).alias("near")))
        states = settle(_next_states(states.where(a.isNull() & b.isNull()), edges))
    if not found:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    tried = found[0]
    for more in found[1:]:
        tried = tried.unionByName(more)
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = tried.where("word <> near").join(known, "near").join(words, "word")
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "n", "near", "near_n").unionByName(turned).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word reaches by following forms; every pass doubles the steps taken."""
    roots = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settle(roots.join(onward, "root", "left"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word's accepted form and the root of its group: word, form, root, n, n_near and form_n.

    ``words`` has distinct values in ``word`` and their count ``n``, as
    ``count_words`` returns.  The form is the near word with the largest count,
    ties to the smaller text, if it is used at least ``times`` times as often;
    otherwise it is null.  Forms lead to ever more frequent words, so following
    them ends, at the root.

    Words without a near word are their own root.  An empty table gives an empty
    result; other columns are ignored.
    """
    words = settle(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    accepted = F.when(-F.col("best.rank") >= times * F.col("n"), F.col("best"))
    chosen = settle(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), accepted["near"].alias("form"),
        (-accepted["rank"]).alias("form_n")))
    return (chosen.join(_roots(chosen.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
