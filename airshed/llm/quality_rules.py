"""Heuristic quality rules: a table of thresholds compiled into one projection of built-in functions.

A rule bounds one measure of a text, such as its symbols per word.  ``verdict``
turns a table of rules into a single boolean column, so adding a rule adds no
pass over the data.  All measures are Spark expressions over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airshed.llm.tables import read

SPACE = r"[\x20\x09-\x0D]+"
WITH_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple(sorted(set(
    "the be to of and that have with in is it for on as are was by this at from or not "
    "der die das und ist in zu den mit von auf für nicht ein eine im des sich dem auch "
    "le la les de des et est un une en que qui dans pour sur pas au du il ne "
    "el la los las de y en que es un una por con para no se del lo como al".split())))


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` is neither under ``least`` nor over ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: A text that breaks one of these has too little to judge: it is short or mostly repeats itself.
BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeated_share", most=0.5),
)
#: Limits known from published web corpus filters.
RULES = (
    Rule("mean_word_length", least=3, most=12),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.06),
    Rule("repeated_lines_share", most=0.5),
)


def verdict(rules: tuple[Rule, ...]) -> Column:
    """True where every rule holds; a measure without a value breaks none."""
    passes = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure)
        if rule.least is not None:
            passes = passes & ~F.coalesce(value < rule.least, F.lit(False))
        if rule.most is not None:
            passes = passes & ~F.coalesce(value > rule.most, F.lit(False))
    return passes


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where a filter on the result is pushed below it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(words: Column) -> Column:
    """Hash and place of each three-word window, in hash order."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(starts, lambda word, i: F.struct(
        F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("place"))))


def _repeated_places(windows: Column) -> Column:
    """Ascending places of the windows that stand next to an equal one in hash order."""
    twice = F.filter(windows, lambda w, i: (w["window"] == F.get(windows, i - 1)["window"])
                     | (w["window"] == F.get(windows, i + 1)["window"]))
    return F.sort_array(F.transform(twice, lambda w: w["place"]))


def _covered(places: Column, width: int = 3) -> Column:
    """Number of words inside windows that begin at ascending places."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(places, start, lambda seen, at: F.struct(
        (at + width).alias("end"), (seen["n"] + at + width - F.greatest(seen["end"], at)).alias("n")), lambda seen: seen["n"])


def measures(docs: DataFrame) -> DataFrame:
    """Counts and ratios of each text, in built-in functions alone.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words inside
    three-word windows that the text has more than once) and the measures that
    rules bound.  Windows are compared by 64-bit hashes within one text.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WITH_WORD)).alias("lines"))
    repeated = _bound(F.col("words"), lambda words: _bound(_windows(words), lambda found: _covered(_repeated_places(found))))
    plain = F.filter("words", lambda w: F.rtrim(F.lower(w), F.lit(".,;:!?")).isin(*STOP_WORDS))
    counts = parts.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"), F.size(plain).alias("n_stop_words"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.try_divide("word_chars", "n_words").alias("mean_word_length"),
        F.try_divide("n_symbols", "n_words").alias("symbols_per_word"),
        F.try_divide("n_stop_words", "n_words").alias("stop_word_share"),
        F.try_divide("n_dup_lines", "n_lines").alias("repeated_lines_share"),
        F.try_divide("n_repeat_words", "n_words").alias("repeated_share"))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """The measures of every text, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rules.  Repeated rows are
    judged alike, an empty table gives an empty result, and other columns are
    ignored.
    """
    passed = verdict(base_rules)
    return measures(docs).select("*", (~passed).alias("base_failed"), (passed & verdict(rules)).alias("kept"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every row of the ``documents`` table."""
    return judge(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_length", "symbols_per_word", "stop_word_share", "repeated_lines_share")
