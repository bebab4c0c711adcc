"""Shared MLlib training and feature engineering helpers."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from ledgermart.runtime.scratch import materialize, materialize_with_metrics
from ledgermart.runtime.sizes import choose_num_partitions

# Default train/test split: models train on data before this date and are evaluated on the rest.
CUTOFF_DATE = date(2024, 8, 1)
# A model that has not converged within this limit is still used, with a :class:`ConvergenceWarning`.
MAX_ITERATIONS = 300

_SEED = 1
_REGULARISATION = 1e-4
_PROFILES_PER_TASK = 10_000


class ConvergenceWarning(UserWarning):
    """A model reached its iteration limit before converging."""


def _warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        warnings.warn(
            f"{model_name} stopped at max_iterations={max_iterations}",
            ConvergenceWarning,
            stacklevel=3,
        )


def fit_logistic_regression(
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    weight_col: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> Column:
    """Fit a logistic regression and return it as an expression that scores any row with the same ``features``.

    If the training data does not contain both classes, return the Laplace-smoothed positive rate as a constant score.
    """
    label = col(label_col).cast("double")
    weight = lit(1.0) if weight_col is None else col(weight_col).cast("double")
    feature_array = array(*(feature.cast("double") for feature in features))
    train_df, metrics = materialize_with_metrics(
        df.select(
            feature_array.alias("values"), label.alias("label"), weight.alias("weight")
        ),
        positive=zeroifnull(F.sum(col("label") * col("weight"))),
        total=zeroifnull(F.sum("weight")),
    )
    if metrics["positive"] in (0, metrics["total"]):
        return lit((metrics["positive"] + 1) / (metrics["total"] + 2))

    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARISATION, maxIter=max_iterations
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("values")))
    _warn_if_not_converged(
        "logistic regression", model.summary.totalIterations, max_iterations
    )
    terms = (
        float(coef) * feature.cast("double")
        for coef, feature in zip(model.coefficients.toArray(), features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def assign_clusters(
    df: DataFrame,
    id_col: str,
    features_col: str,
    k: int,
    output_col: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run k-means on the array column ``features_col`` and add each row's cluster ID as ``output_col``.

    Initial centroids are sampled, so the rows are first repartitioned and sorted by ``id_col``. This makes the
    clusters deterministic regardless of the input's partitioning and row order.
    """
    df, metrics = materialize_with_metrics(df)
    if not metrics["rows"]:
        return df.withColumn(output_col, lit(0))
    vectors = df.withColumn("_vector", array_to_vector(features_col))
    # The default solver fails if there are fewer distinct feature vectors than clusters.
    estimator = KMeans(
        featuresCol="_vector",
        predictionCol=output_col,
        k=k,
        seed=_SEED,
        maxIter=max_iterations,
        solver="row",
    )
    num_partitions = choose_num_partitions(df, metrics["rows"], _PROFILES_PER_TASK)
    model = estimator.fit(
        vectors.repartition(num_partitions, id_col).sortWithinPartitions(id_col)
    )
    _warn_if_not_converged("k-means", model.summary.numIter, max_iterations)
    return materialize(model.transform(vectors).drop("_vector"))


def collect_count_map(key_col: str, count_col: str) -> Column:
    """Aggregate a group into a map of key to count. Expects a small number of keys, with one row per key."""
    return map_from_entries(collect_list(struct(key_col, count_col)))


def to_proportion_vector(counts_col: str, total_col: str, keys: Column) -> Column:
    """Convert the map ``counts_col`` to an array of shares of ``total_col`` in ``keys`` order, zero for missing keys."""
    return transform(
        keys, lambda key: zeroifnull(try_element_at(counts_col, key)) / col(total_col)
    )
