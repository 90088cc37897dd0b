"""Text models: a decision list labeller, and Spark MLlib models for error page detection and section clustering."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.text import WORD_PATTERN, word_set
from shelfpress.operators.lookup import salted_join
from shelfpress.workspace import materialize

logger = logging.getLogger(__name__)

# Feature hashing maps every word to one of this many features, so no word is out of vocabulary.
NUM_HASHED_FEATURES = 1 << 15
# Additive smoothing: score each word as if it had also occurred this many times with other labels.
_CONFIDENCE_SMOOTHING = 3


def assign_split(label: Column, row_id: Column) -> Column:
    """Return ``unlabelled`` for a null label, ``test`` for every fifth id, and ``train`` otherwise."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(row_id % 5 == 0, "test")
        .otherwise("train")
    )


def _make_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )


def _warn_if_not_converged(
    model_name: str, n_iterations: int, max_iterations: int
) -> None:
    if n_iterations >= max_iterations:
        logger.warning(
            "%s stopped at max_iterations=%d and may not have converged.",
            model_name,
            max_iterations,
        )


def _label_tokens() -> Column:
    """Explode the words of ``text`` plus an empty token, which every text shares and so predicts the majority label."""
    return F.explode(F.array_append(word_set("text"), "")).alias("word")


def fit_labeller(examples: DataFrame) -> DataFrame:
    """Learn ``label`` from ``text``, returning each ``word``'s most frequent label as ``predicted``, with a ``confidence``.

    A single word in a product text usually determines the label and the rest are noise, which suits a decision list
    (Yarowsky, 1994). The model is a DataFrame, so neither vocabulary size nor the number of labels is limited.
    """
    counts = examples.select("label", _label_tokens()).groupBy("word", "label").count()
    return counts.groupBy("word").agg(
        F.max_by("label", F.struct("count", "label")).alias("predicted"),
        (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def apply_labeller(model: DataFrame, df: DataFrame) -> DataFrame:
    """Replace ``text`` with the prediction of its highest-confidence word, if any. The other columns must form a unique key."""
    key_cols = df.drop("text").columns
    word_predictions = salted_join(
        df.select(*key_cols, _label_tokens()), model, ["word"], spread_by=key_cols
    )
    best = word_predictions.groupBy(*key_cols).agg(
        F.max(F.struct("confidence", "predicted")).alias("best")
    )
    return best.select(*key_cols, "best.predicted", "best.confidence")


def build_page_featurizer() -> PipelineModel:
    """Build a pipeline that turns ``html`` into binary bag-of-words ``features``, including tag and class names."""
    return PipelineModel(
        [
            RegexTokenizer(
                inputCol="html", outputCol="words", pattern=WORD_PATTERN, gaps=False
            ),
            _make_hashing_tf(),
        ]
    )


def fit_detector(examples: DataFrame, max_iterations: int) -> PipelineModel | None:
    """Fit a classifier for a boolean ``label`` on ``build_page_featurizer`` output. Return None if a class is missing.

    Class weights are balanced because error pages are rare and the majority class would otherwise dominate.
    """
    class_counts = dict(examples.groupBy("label").count().take(2))
    if len(class_counts) < 2:
        return None
    weighted = examples.select(
        "features",
        F.col("label").cast("double").alias("target"),
        F.when(F.col("label"), class_counts[False] / class_counts[True])
        .otherwise(1.0)
        .alias("weight"),
    )
    estimator = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=0.01,
        standardization=False,
        maxIter=max_iterations,
    )
    classifier = estimator.fit(weighted)
    _warn_if_not_converged(
        "The error page detector", classifier.summary.totalIterations, max_iterations
    )
    return PipelineModel([*build_page_featurizer().stages, classifier])


def cluster_word_sets(
    word_sets: DataFrame,
    n_sections: int,
    seed: int,
    max_iterations: int,
    max_attempts: int = 5,
) -> DataFrame:
    """Assign a ``section`` to each row of distinct ``words`` and its ``weight``, using spherical k-means.

    K-means can leave a cluster empty or assign most rows to one cluster. In that case it is retried with
    different seeds, and the most balanced result is returned.
    """
    vectors = _make_hashing_tf().transform(word_sets)
    estimator = KMeans(
        k=n_sections,
        distanceMeasure="cosine",
        weightCol="weight",
        predictionCol="section",
    )
    results = []
    for attempt in range(max_attempts):
        model = (
            estimator.setMaxIter(max_iterations).setSeed(seed + attempt).fit(vectors)
        )
        _warn_if_not_converged("Clustering", model.summary.numIter, max_iterations)
        sections = materialize(model.transform(vectors).drop("features"))
        sizes = [
            size
            for _, size in sections.groupBy("section").sum("weight").take(n_sections)
        ]
        n_empty = n_sections - len(sizes)
        largest_share = max(sizes) / sum(sizes)
        if n_empty == 0 and largest_share <= 0.5:
            return sections
        results.append((n_empty, largest_share, attempt, sections))
    return min(results)[-1]


def with_section_similarity(sections: DataFrame) -> DataFrame:
    """Return each ``set_id`` with its ``section`` and cosine ``similarity`` to the section centroid, using unhashed words."""
    normalized_value = F.pow(F.size("words"), -0.5).alias("x")
    tokens = sections.select(
        "set_id",
        "section",
        "weight",
        normalized_value,
        F.explode("words").alias("word"),
    )
    centroids = materialize(
        tokens.groupBy("section", "word").agg(
            F.sum(F.col("weight") * F.col("x")).alias("total")
        )
    )
    norms = centroids.groupBy("section").agg(
        F.sqrt(F.sum(F.col("total") ** 2)).alias("length")
    )
    centroids_with_norms = salted_join(
        centroids, norms, ["section"], spread_by=["word"]
    )
    terms = salted_join(
        tokens, centroids_with_norms, ["section", "word"], spread_by=["set_id"]
    )
    cosine = F.sum(F.col("x") * F.col("total") / F.col("length"))
    return terms.groupBy("set_id", "section").agg(
        F.least(cosine, F.lit(1.0)).alias("similarity")
    )
