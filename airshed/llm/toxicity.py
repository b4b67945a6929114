"""Toxicity scores from a lexicon that tolerates misspellings and knows quotation.

The lexicon is a trie of the words and word stems that labelled toxic documents
have and clean ones lack.  A
Levenshtein automaton runs over the trie, so one pass over a word finds every
term within one edit.  The words around a match tell abuse from quotation.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airshed.llm.labels import Fold, training_sample
from airshed.llm.tables import read

#: Words near a term that report it instead of using it.
REPORTING = frozenset("said says called quote quoted word words term insult insults slur wrote comment".split())
WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile("[\"“”„«»]")
END = "$"


@dataclass(frozen=True)
class ToxicityModel:
    """How a lexicon is learned and how matches add up.

    ``toxic_rows`` and ``clean_rows`` bound the labelled sample.  ``window`` is
    the number of characters looked at on each side of a match.
    """

    toxic_rows: int = 1500
    clean_rows: int = 4500
    least_fuzzy: int = 5
    exact: float = 0.9
    misspelled: float = 0.6
    quoted: float = 0.1
    window: int = 60
    toxic_from: float = 0.3


@dataclass
class Lexicon:
    """A trie of terms, run as a lazily built automaton that allows one edit.

    A term ending in ``$`` is a whole word, others are stems.  An automaton state
    is a set of (trie node, edits so far); its steps are remembered.
    """

    terms: dict[str, bool]
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, bool] = field(default_factory=dict)
    steps: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term, fuzzy in self.terms.items():
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            self.ends[node] = fuzzy

    def _closed(self, places: Iterable[tuple[int, int]]) -> frozenset:
        """Add places that leave out one letter of a term, and keep the fewest edits of each node."""
        least: dict[int, int] = {}
        for node, edits in places:
            skipped = [(c, 1) for letter, c in self.children[node].items() if letter != END] if not edits else []
            for at, cost in ((node, edits), *skipped):
                least[at] = min(cost, least.get(at, 2))
        return frozenset(least.items())

    def _step(self, state: frozenset, char: str) -> tuple[frozenset, int | None]:
        """The state after a letter, and the edits of a term that is complete there."""
        places = []
        for node, edits in state:
            if char in self.children[node]:
                places.append((self.children[node][char], edits))
            if not edits and char != END:
                places += [(child, 1) for letter, child in self.children[node].items() if letter not in (char, END)]
                places.append((node, 1))
        goal = self._closed(places)
        done = [edits for node, edits in goal if node in self.ends and (not edits or self.ends[node])]
        return goal, min(done, default=None)

    def edits(self, word: str) -> int | None:
        """Edits between a lower-case word and the closest term: 0, 1 or None."""
        state, best = self._closed([(0, 0)]), None
        for char in word + END:
            known = self.steps.get((state, char))
            if known is None:
                known = self.steps[state, char] = self._step(state, char)
            state, found = known
            if found is not None:
                best = found if best is None else min(best, found)
                if not best:
                    return 0
            if not state:
                break
        return best


def learn(rows: Iterable[tuple[str, int]], how: ToxicityModel = ToxicityModel()) -> Lexicon:
    """Build the lexicon from (text, toxic) rows.

    Support for a stem is the number of different words before it in toxic texts,
    so copies of one text count once.  A stem is taken if chance would hardly
    give its support without a use in a clean text.  It tolerates an edit if no
    clean word is that close.
    """
    before, clean, n_toxic, n_clean = defaultdict(set), Counter(), 0, 0
    for text, toxic in rows:
        found = WORD.findall(text.lower())
        if toxic:
            n_toxic += len(found)
            for last, word in zip(["", *found], found):
                before[word].add(last)
        else:
            n_clean += len(found)
            clean.update(set(found))
    support: Counter = Counter()
    for word, contexts in before.items():
        for k in range(3, len(word) + 2):
            support[(word + END)[:k]] += len(contexts)
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    least = max(4, math.ceil((math.log(len(support) + 1) + 3) / -math.log(share)))
    stems = {stem: n for stem, n in support.items() if n >= least}
    used: Counter = Counter()
    for word, n in clean.items():
        for k in range(3, len(word) + 2):
            if (word + END)[:k] in stems:
                used[(word + END)[:k]] += n
    good = {stem for stem, n in stems.items() if used[stem] * 50 <= n}
    terms = {_narrowed(stem, stems) for stem in good if stem[:-1] not in good}
    long_enough = {term: len(term.rstrip(END)) >= how.least_fuzzy for term in terms}
    trial = Lexicon(long_enough)
    near = [word for word in clean if trial.edits(word) == 1]
    return Lexicon({term: fuzzy and not any(Lexicon({term: True}).edits(w) == 1 for w in near)
                    for term, fuzzy in long_enough.items()})


def _narrowed(stem: str, support: dict[str, int]) -> str:
    """Lengthen a stem for as long as a single continuation carries nearly all of its support."""
    letters = {s[-1] for s in support}
    while not stem.endswith(END):
        longer = max((stem + c for c in letters), key=lambda s: support.get(s, 0))
        if support.get(longer, 0) < 0.98 * support[stem]:
            break
        stem = longer
    return stem


def _quoted(text: str, start: int, end: int, window: int) -> bool:
    """True if the match stands between quotation marks or next to a reporting word."""
    left, right = text[max(0, start - window):start], text[end:end + window]
    inside = len(QUOTES.findall(left)) % 2 == 1 and QUOTES.search(right) is not None
    return inside or not REPORTING.isdisjoint(WORD.findall(left)[-3:] + WORD.findall(right)[:3])


def score_text(text: str, lexicon: Lexicon, known: dict[str, int | None], how: ToxicityModel) -> float:
    """Chance that at least one match is abuse; ``known`` remembers words seen before."""
    text, clean = text.lower(), 1.0
    for word in set(WORD.findall(text)):
        if word not in known:
            known[word] = lexicon.edits(word)
        if known[word] is None:
            continue
        weight = how.misspelled if known[word] else how.exact
        for match in re.finditer(rf"(?<![^\W\d_]){re.escape(word)}(?![^\W\d_])", text):
            clean *= 1 - weight * (how.quoted if _quoted(text, *match.span(), how.window) else 1)
    return 1 - clean


def train(docs: DataFrame, labels: DataFrame, fold: Fold, how: ToxicityModel = ToxicityModel()) -> Lexicon:
    """Learn from a bounded sample of labelled rows outside the held-out fold."""
    sample = training_sample(docs, labels, "toxic", fold, {1: how.toxic_rows, 0: how.clean_rows})
    return learn(((text, y) for text, y in sample.select("text", "y").toLocalIterator()), how)


def toxicity_of(lexicon: Lexicon, how: ToxicityModel = ToxicityModel()) -> Callable[[str], Column]:
    """A function from a text column to its toxicity, 0 to 1; null and empty texts score 0."""
    terms = lexicon.terms

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Lexicon(terms)
        for texts in batches:
            known: dict[str, int | None] = {}
            yield pa.array([score_text(t, own, known, how) if t else 0.0 for t in texts.to_pylist()], pa.float64())

    return scores


FOLD = Fold(4, 2)


def drop_toxic(docs: DataFrame, labels: DataFrame, fold: Fold = FOLD, how: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Keep the documents that score below the limit, with all their columns unchanged.

    Null and empty texts are kept, and repeated rows are judged alike.
    """
    return docs.where(toxicity_of(train(docs, labels, fold, how), how)("text") < how.toxic_from)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table."""
    docs, how = read(spark, root, "documents"), ToxicityModel()
    score = toxicity_of(train(docs, read(spark, root, "labels"), FOLD, how), how)
    return (docs.select("doc_id", FOLD.holds().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= how.toxic_from).cast("int")))
