"""Text quality as a sparse ensemble of rules over text statistics.

Shallow trees are fitted to labelled documents. Every path from a root to a
node is a rule: a conjunction of bounds on statistics. Logistic regression
with a lasso penalty keeps few of the rules and weighs them, and the result
is compiled into one Spark column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import others, quoted
from textmill.session import fresh_dir

# Labelled documents that the rules are fitted to, at most about this many.
TRAINING_ROWS = 20_000


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, as columns; all are 0 for an empty text."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    words = F.split(text, " ")
    return {
        "length": F.log1p(F.char_length(text).cast("double")),
        "word_length": F.char_length(text) / F.size(words),
        "distinct_words": F.when(text == "", 0.0).otherwise(
            F.size(F.array_distinct(words)) / F.size(words)),
        "symbols": F.regexp_count(text, F.lit(r"[#$%&*|~^=+<>{}\[\]\\_@!]")) / chars,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "bars": F.regexp_count(text, F.lit(r"\|")) / F.size(words),
        "digits": F.regexp_count(text, F.lit(r"[0-9]")) / chars,
        "sentence_ends": F.regexp_count(text, F.lit(r"[.?]")) / chars,
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds ``(statistic, is upper bound, threshold)`` and its weight."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        """Whether a row of statistics meets every bound."""
        return reduce(Column.__and__, [
            F.col(name) <= limit if upper else F.col(name) > limit
            for name, upper, limit in self.bounds])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The score of a row of statistics as one column expression."""
        total = reduce(Column.__add__, [F.when(r.holds(), r.weight).otherwise(0.0)
                                        for r in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], above: tuple = ()) -> set[tuple]:
    """The bounds on the way to each node below ``node``, of a fitted Spark tree."""
    if not node.subtreeDepth():
        return set()
    split = node.split()
    name, limit = names[split.featureIndex()], float(split.threshold())
    found = set()
    for child, upper in ((node.leftChild(), True), (node.rightChild(), False)):
        bounds = (*above, (name, upper, limit))
        found |= {tuple(sorted(bounds))} | _paths(child, names, bounds)
    return found


def fit(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality", training_rows: int = TRAINING_ROWS, trees: int = 16,
        depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Fit the rules to the documents that ``labels`` marks 0 or 1.

    At most about ``training_rows`` labelled documents are used, chosen by a
    hash of their id. Null labels are ignored; a document labelled twice
    counts with its lowest label. With no labels the score is 0.5 everywhere,
    with labels of one kind it is their smoothed share.
    """
    spark = documents.sparkSession
    marks = (labels.where(F.col(quoted(label)).isin(0, 1) & F.col(quoted(doc_id)).isNotNull())
             .groupBy(F.col(quoted(doc_id)).alias("labelled_id"))
             .agg(F.min(quoted(label)).cast("double").alias("label")))
    counts = {r.label: r["count"] for r in marks.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        share = (counts.get(1.0, 0) + 0.5) / (total + 1)
        return RuleEnsemble(_logit(share), ())
    buckets = 1 << 20
    chosen = marks.where(F.pmod(F.xxhash64("labelled_id", F.lit(seed)), F.lit(buckets))
                         < buckets * training_rows / total)
    stats = statistics(F.col(quoted(text)))
    names = list(stats)
    at = fresh_dir(spark, "quality-sample")
    # The sample is bounded by training_rows, so it is small enough to broadcast.
    (documents.join(F.broadcast(chosen), F.col(quoted(doc_id)) == F.col("labelled_id"))
     .select("label", *[c.alias(n) for n, c in stats.items()]).write.parquet(at))
    sample = spark.read.parquet(at).coalesce(4)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="onethird", minInstancesPerNode=5,
                                    seed=seed)
    fitted = forest.fit(sample.select("label", array_to_vector(F.array(*names)).alias("features")))
    bounds = sorted(set().union(*(_paths(t._call_java("rootNode"), names) for t in fitted.trees)))
    rules = [Rule(b) for b in bounds]
    if not rules:
        return RuleEnsemble(_logit((counts[1.0] + 0.5) / (total + 1)), ())
    held = F.array(*[r.holds().cast("double") for r in rules])
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=40)
    line = lasso.fit(sample.select("label", array_to_vector(held).alias("features")))
    weights = line.coefficients.toArray().tolist()
    kept = tuple(Rule(r.bounds, w) for r, w in zip(rules, weights) if w)
    return RuleEnsemble(float(line.intercept), kept)


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def score(documents: DataFrame, rules: RuleEnsemble, text: str = "text",
          column: str = "score") -> DataFrame:
    """``documents`` with the probability of label 1 of each whole text as ``column``.

    Null texts are scored as empty ones. A column of this name is replaced.
    """
    kept = [F.col(quoted(c)) for c in others(documents, [column])]
    stats = F.struct(*[c.alias(n) for n, c in statistics(F.col(quoted(text))).items()])
    # An outer generator keeps the optimizer from copying the statistics into every rule.
    staged = documents.select(F.struct(*kept).alias("row"), F.inline_outer(F.array(stats)))
    scored = staged.select("row", rules.score().alias("scored"))
    return scored.select("row.*", F.col("scored").alias(column))
