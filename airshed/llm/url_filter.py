"""URL filtering: host and path rules first, then a classifier over character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airshed.llm.tables import read
from airshed.llm.url_examples import URL_EXAMPLES


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


@dataclass(frozen=True)
class UrlModel:
    """Sizes of the n-grams, of their hash space, and the score from which a URL is blocked."""

    grams: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 12
    regularisation: float = 0.001
    block_from: float = 0.7


def with_parts(urls: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty without a scheme."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract("url", parts, i), F.lit(""))

    return urls.withColumn("host", F.translate(part(1), ascii_uppercase, ascii_lowercase)).withColumn("path", part(2))


def _characters(urls: DataFrame) -> DataFrame:
    """Host and path as characters, with marks at both ends and every number as 0."""
    text = F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$"))
    return urls.withColumn("characters", F.split(F.regexp_replace(text, "[0-9]+", "0"), ""))


def train(examples: DataFrame, how: UrlModel = UrlModel()) -> PipelineModel:
    """Fit the classifier on a small table of url and blocked (0 or 1)."""
    grams = [NGram(n=n, inputCol="characters", outputCol=f"grams_{n}") for n in how.grams]
    counts = [HashingTF(numFeatures=how.buckets, binary=True, inputCol=f"grams_{n}", outputCol=f"counts_{n}") for n in how.grams]
    joined = VectorAssembler(inputCols=[f"counts_{n}" for n in how.grams], outputCol="features")
    model = LogisticRegression(labelCol="blocked", regParam=how.regularisation, maxIter=20)
    return Pipeline(stages=[*grams, *counts, joined, model]).fit(_characters(with_parts(examples)))


def judge(pages: DataFrame, model: PipelineModel, rules: tuple[Rule, ...] = RULES,
          how: UrlModel = UrlModel()) -> DataFrame:
    """Verdict on each page's url: page_id, host, path, rule, verdict and the classifier's score.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest rule decides.  Where none fits, the classifier does, and ``rule``
    is null.

    A null url, or one without ``://``, has an empty host and path and is left to
    the classifier.  Repeated rows are judged alike; other columns are ignored.
    """
    urls = _characters(with_parts(pages.select("page_id", "url")))
    choice, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        choice, verdict = F.when(fits, str(rule)).otherwise(choice), F.when(fits, rule.verdict).otherwise(verdict)
    score = vector_to_array("probability")[1]
    return (model.transform(urls).withColumn("score", score)
            .select("page_id", "host", "path", choice.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("score") >= how.block_from, "block").otherwise("allow")).alias("verdict"),
                    "score"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all urls of the ``pages`` table."""
    examples = spark.createDataFrame(URL_EXAMPLES, "url string, blocked int").coalesce(1)
    return judge(read(spark, root, "pages"), train(examples))
