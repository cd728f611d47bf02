"""A quality classifier made of rules: short conditions on text statistics with lasso weights."""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordstats.llm.mixing import word_count
from recordstats.session import checkpointed

#: (statistic, comparison with the threshold, threshold); True: at most, False: above.
Condition = tuple[str, bool, float]


def _matches(text: Column, pattern: str) -> Column:
    """How many characters ``pattern`` deletes from ``text``; each match has to be a run within one class."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe how a text is written, each from the whole text. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars, words = F.length(text).cast("double"), F.greatest(word_count(text), F.lit(1)).cast("double")
    some = F.greatest(chars, F.lit(1.0))
    return {
        "log_chars": F.log1p(chars),
        "word_length": chars / words,
        "capitals": _matches(text, r"\p{Lu}+") / some,
        "digits": _matches(text, r"[0-9]+") / some,
        "stops": _matches(text, r"[.,;:]+") / words,
        "signs": _matches(text, r"[^\p{L}\p{N}\s.,;:]+") / words,
        "short_words": F.regexp_count(text, F.lit(r"(?<![^\s])\p{L}{1,3}(?![^\s.,;:])")) / words,
        "lines": _matches(text, r"\n+") / words,
        "distinct_words": F.size(F.array_distinct(F.split(text, " "))) / words,
    }


def _paths(node: JavaObject, names: list[str], above: frozenset[Condition] = frozenset()) -> set[frozenset[Condition]]:
    """The conditions on the way to every node of a fitted tree except the root."""
    found = {above} if above else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        found |= _paths(node.leftChild(), names, above | {(name, True, threshold)})
        found |= _paths(node.rightChild(), names, above | {(name, False, threshold)})
    return found


def _holds(rule: frozenset[Condition], within: str = "") -> Column:
    tests = (F.col(within + name) <= at if most else F.col(within + name) > at for name, most, at in sorted(rule))
    return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """The rules that the lasso kept, with their weights on the log odds."""

    base: float
    rules: tuple[tuple[frozenset[Condition], float], ...]

    @property
    def learned(self) -> bool:
        """False if the score is one half for every text, as it is without labelled rows."""
        return bool(self.rules) or self.base != 0

    def score(self, within: str = "") -> Column:
        """The probability of good quality, over the columns of ``text_statistics`` (``within`` a struct: its name and a dot)."""
        odds = reduce(lambda a, r: a + F.when(_holds(r[0], within), r[1]).otherwise(0.0), self.rules, F.lit(self.base))
        return 1 / (1 + F.exp(-odds))


def fit_rules(
    labelled: DataFrame, names: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7
) -> RuleEnsemble:
    """Learn a rule ensemble from rows with the statistics ``names`` and a ``label`` of 0 or 1.

    A forest of shallow trees proposes the rules: every path from a root is a
    conjunction of conditions. A logistic regression with an L1
    penalty then weighs them, and most get no weight. All rows are used, in Spark; only the trees
    and the weights reach the driver. Without rows, or with one class only, there are no rules and the score is
    the share of label 1 (0.5 without rows).
    """
    count, good = labelled.select(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (good + 0.5) / (count + 1)
    if good in (0, count):
        return RuleEnsemble(math.log(share / (1 - share)), ())
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, seed=seed).fit(rows)
    rules = sorted(set().union(*(_paths(tree._call_java("rootNode"), names) for tree in forest.trees)), key=sorted)
    if not rules:
        return RuleEnsemble(math.log(share / (1 - share)), ())
    fired = F.array(*(_holds(rule).cast("double") for rule in rules))
    fired_rows = checkpointed(labelled.select("label", array_to_vector(fired).alias("features")))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(fired_rows)
    weights = zip(rules, map(float, lasso.coefficients.toArray()))
    return RuleEnsemble(float(lasso.intercept), tuple((rule, weight) for rule, weight in weights if weight))


def held_out(id_col: Column) -> Column:
    """True for the quarter of ids that never teach: those whose CRC-32 leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> RuleEnsemble:
    """Fit on the documents of ``stats`` that have a label and are not held out.

    ``stats`` holds the id and the columns of ``text_statistics``. Labels other than 0 and 1, and null
    ids, teach nothing; where an id has several labels, each of them counts.
    """
    names = [c for c in stats.columns if c != id_col]
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("double").alias("label"))
    teaching = stats.where(~held_out(F.col(id_col))).join(known, id_col).select("label", *names)
    return fit_rules(checkpointed(teaching), names)


def drop_poor_texts(
    docs: DataFrame, labels: DataFrame, least_score: float, id_col: str = "doc_id", text_col: str = "text", keep_unjudged: bool = False
) -> DataFrame:
    """The rows of ``docs`` that rules learned from ``labels`` score at least ``least_score``.

    With ``keep_unjudged`` all rows stay, with a warning, if no label matches a document that may teach.
    The statistics are computed twice, for the fit and for the decision, so that no text is shuffled.
    """
    statistics = text_statistics(F.col(text_col))
    columns = [column.alias(name) for name, column in statistics.items()]
    ensemble = learn_quality(docs.select(F.col(id_col), *columns), labels, id_col)
    if keep_unjudged and not ensemble.learned:
        warnings.warn("no label matches a document that may teach: all documents are kept", stacklevel=2)
        return docs
    # behind a generator of one row each statistic is computed once, not once for each rule
    described = docs.withColumn("_statistics", F.struct(*columns))
    scored = described.withColumn("_statistics", F.explode(F.array("_statistics")))
    return scored.where(ensemble.score("_statistics.") >= least_score).drop("_statistics")
