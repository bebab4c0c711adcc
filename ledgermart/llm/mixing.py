"""Sample a corpus so that its tokens meet target shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales the token count of each cell (combination
of values) one column at a time until all marginals match their targets. A document's sampling probability is the
product of its values' factors. Targets, cells and factors are DataFrames, so high-cardinality columns are supported.
"""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    exp,
    inline,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from ledgermart.llm.columns import collection_literal, text_or_empty, unique_column_name
from ledgermart.operators.matching import lookup_join
from ledgermart.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.session import configure, run_concurrently

# Target weights for the values of one column, as a mapping or a DataFrame with one ``weight`` per ``value``.
# The None key covers nulls and all unlisted values.
Weights = Mapping[str | None, float] | DataFrame

# Category index (``place``) shared by nulls and unlisted values.
_OTHER_INDEX = -1
_SHRINK_FACTOR = 0.9
_MIN_KEYWORD_LENGTH = 5


class SamplingFactors(NamedTuple):
    """The ``log_factor`` of each listed ``value`` in a column, and a default for the rest. ``-inf`` drops all rows."""

    named: DataFrame
    rest: float


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as per-column factors.

    ``tokens`` is the expected sample size. ``largest_gap`` is the maximum deviation from the target share over any
    subset of one column's values, so many small errors cannot go unnoticed.
    """

    factors: Mapping[str, SamplingFactors]
    tokens: float
    largest_gap: float

    def with_probability(
        self, docs: DataFrame, output: str = "probability", **columns: Column
    ) -> DataFrame:
        """Add each row's sampling probability. ``columns`` overrides fitted columns with expressions, by name."""
        log_rate_column = unique_column_name(docs, "log_rate")
        log_factor_column = unique_column_name(docs, "log_factor")
        docs = docs.withColumn(log_rate_column, lit(0.0))
        for name, (factor_table, default) in self.factors.items():
            docs = _lookup_by_value(
                docs,
                columns.get(name, col(name)),
                factor_table,
                log_factor_column,
                default,
            )
            docs = docs.withColumn(
                log_rate_column, col(log_rate_column) + col(log_factor_column)
            ).drop(log_factor_column)
        return docs.withColumn(output, _sampling_rate(col(log_rate_column))).drop(
            log_rate_column
        )

    def sample(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        seed: int = 0,
        **columns: Column,
    ) -> DataFrame:
        """Sample rows by their probability using :func:`is_sampled`. The schema is unchanged."""
        prob_column = unique_column_name(docs, "probability")
        return (
            self.with_probability(docs, prob_column, **columns)
            .where(is_sampled(col(prob_column), id_column, seed))
            .drop(prob_column)
        )


class _RakingResult(NamedTuple):
    """Per-column ``log_factor`` by ``place``, expected token count, maximum sampling rate and residual error."""

    logs: list[DataFrame]
    tokens: float
    highest_rate: float
    gap: float


def is_sampled(probability: Column, id_column: str = "doc_id", seed: int = 0) -> Column:
    """Return whether a row is sampled.

    The draw is a seeded hash of the ID, so reruns are deterministic and duplicate rows are kept or dropped together.
    """
    return (
        shiftrightunsigned(xxhash64(lit(f"mix {seed}"), id_column), 11) / 2.0**53
        < probability
    )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Weights],
    keep_share: float,
    tokens_column: str = "n_tokens",
    tolerance: float = 1e-6,
    max_sweeps: int = 500,
    cells_in_memory: int = 1_000_000,
) -> Mixture:
    """Fit sampling rates that keep ``keep_share`` of the tokens in ``docs`` and match the ``targets``.

    Sampling is without replacement, so if a value has too few tokens for its weight, the sample shrinks until all
    targets are met. Infeasible targets emit a warning and return the closest mixture reached within ``max_sweeps``.
    Up to ``cells_in_memory`` cells are raked on the driver. Larger inputs use distributed joins, with the same result.

    Values are compared as strings. The weight of a value with no tokens is redistributed to the others, and a value
    with no weight is not sampled. Null and negative token counts are treated as zero. If there are no tokens at all,
    every row is kept.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    spark = configure(docs.sparkSession)
    columns = range(len(targets))
    weight_tables = run_concurrently(
        spark,
        [partial(_build_weight_table, spark, weights) for weights in targets.values()],
    )
    cells, metrics = materialize_with_metrics(
        _aggregate_cells(docs, dict(zip(targets, weight_tables)), tokens_column),
        tokens=F.sum("tokens"),
        wanted=count_if("is_wanted"),
    )
    if not metrics["rows"]:
        return Mixture({}, 0.0, 0.0)
    if not metrics["wanted"]:
        raise ValueError("no document has a positive weight in every column")

    cells = cells.where("is_wanted")
    capacities = run_concurrently(
        spark, [partial(_compute_capacity, cells, i) for i in columns]
    )
    shares = [
        (col(f"weight{i}") / total_weight).alias(f"share{i}")
        for i, (total_weight, _) in enumerate(capacities)
    ]
    cells = cells.select("tokens", *(f"place{i}" for i in columns), *shares)
    budget = min(
        keep_share * metrics["tokens"], *(max_tokens for _, max_tokens in capacities)
    )
    rake = (
        _rake_in_memory if metrics["wanted"] <= cells_in_memory else _rake_distributed
    )
    while True:
        result = rake(cells, columns, budget, tolerance, max_sweeps)
        if result.gap <= tolerance or result.highest_rate < 1:
            break
        budget *= _SHRINK_FACTOR
    if result.gap > tolerance:
        warnings.warn(
            f"the target weights cannot all be met: shares are off by {result.gap:.2g}",
            stacklevel=2,
        )
    factors = run_concurrently(
        spark,
        [
            partial(_build_factors, table, logs)
            for table, logs in zip(weight_tables, result.logs)
        ],
    )
    return Mixture(dict(zip(targets, factors)), result.tokens, result.gap)


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Build a lookup table of each ``value``, its ``weight`` and a unique category index (``place``)."""
    if not isinstance(weights, DataFrame):
        entries = [
            {"value": value, "weight": float(weight)}
            for value, weight in weights.items()
        ]
        entries = collection_literal(
            entries, "array<struct<value:string,weight:double>>"
        )
        weights = spark.range(1, numPartitions=1).select(inline(entries))
    category_index = when(col("value").isNull(), _OTHER_INDEX).otherwise(
        monotonically_increasing_id()
    )
    table = weights.select(
        col("value").cast("string"),
        col("weight").cast("double"),
        category_index.alias("place"),
    )
    table, metrics = materialize_with_metrics(
        table, negative=count_if(col("weight") < 0)
    )
    if metrics["negative"]:
        raise ValueError("no weight may be negative")
    return table


def _lookup_by_value(
    df: DataFrame, value: Column, lookup_table: DataFrame, output: str, default: float
) -> DataFrame:
    """Look up ``value`` in a two-column table and add the result as ``output``, or ``default`` if there is no match."""
    join_key = unique_column_name(df, "value")
    joined = lookup_join(
        df.withColumn(join_key, value.cast("string")),
        broadcast_if_small(lookup_table.toDF(join_key, output)),
        [join_key],
    )
    return joined.withColumn(output, coalesce(output, lit(default))).drop(join_key)


def _aggregate_cells(
    docs: DataFrame, weight_tables: Mapping[str, DataFrame], tokens_column: str
) -> DataFrame:
    """Sum ``tokens`` per cell and join its target weights. ``is_wanted`` marks cells whose weights are all positive."""
    values = [
        col(name).cast("string").alias(f"value{i}")
        for i, name in enumerate(weight_tables)
    ]
    cells = docs.where(col(tokens_column) > 0).select(
        col(tokens_column).alias("tokens"), *values
    )
    for i, table in enumerate(weight_tables.values()):
        cells = _lookup_by_value(
            cells,
            col(f"value{i}"),
            table.select("value", "place"),
            f"place{i}",
            _OTHER_INDEX,
        )
    cells = cells.groupBy(*(f"place{i}" for i in range(len(weight_tables))))
    cells = cells.agg(F.sum("tokens").cast("double").alias("tokens"))
    is_eligible = lit(True)
    for i, table in enumerate(weight_tables.values()):
        weights = table.select("place", "weight").toDF(f"place{i}", f"weight{i}")
        cells = lookup_join(cells, broadcast_if_small(weights), [f"place{i}"])
        is_eligible &= col(f"weight{i}") > 0
    return cells.withColumn("is_wanted", is_eligible)


def _compute_capacity(cells: DataFrame, at: int) -> tuple[float, float]:
    """Return the total weight and maximum sample size for the column at index ``at``.

    Only values that have tokens are counted. The sample size is limited by the value with the fewest tokens per weight.
    """
    marginals = cells.groupBy(f"place{at}", col(f"weight{at}").alias("weight")).agg(
        F.sum("tokens").alias("tokens")
    )
    return tuple(
        marginals.agg(
            F.sum("weight"), F.sum("weight") * F.min(col("tokens") / col("weight"))
        ).first()
    )


def _rake_in_memory(
    cells: DataFrame, columns: range, budget: float, tolerance: float, max_sweeps: int
) -> _RakingResult:
    """Rake the cells to their target shares of ``budget``, capping sampling rates at 1.

    Runs on the driver, so iterations do not trigger Spark jobs.
    """
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy()
    categories = []
    codes = []
    target_marginals = []
    for i in columns:
        unique_ids, first_indices, inverse = np.unique(
            table[f"place{i}"].to_numpy(), return_index=True, return_inverse=True
        )
        categories.append(unique_ids)
        codes.append(inverse)
        target_marginals.append(budget * table[f"share{i}"].to_numpy()[first_indices])
    log_factors, log_rates = [
        np.zeros(len(target)) for target in target_marginals
    ], np.zeros(len(tokens))

    def compute_marginal(column: int) -> np.ndarray:
        return np.bincount(
            codes[column],
            tokens * np.exp(np.minimum(log_rates, 0)),
            len(target_marginals[column]),
        )

    for _ in range(max_sweeps):
        for column, target in enumerate(target_marginals):
            current = compute_marginal(column)
            step = np.log(
                np.divide(target, current, out=np.ones(len(target)), where=current > 0)
            )
            log_factors[column] += step
            log_rates += step[codes[column]]
        residuals = (
            compute_marginal(column) - target
            for column, target in enumerate(target_marginals)
        )
        gap = max(
            np.abs(residual).sum() + abs(residual.sum()) for residual in residuals
        ) / (2 * budget)
        if gap <= tolerance:
            break
    rates = np.exp(np.minimum(log_rates, 0))
    spark = cells.sparkSession
    factor_tables = [
        spark.createDataFrame(pa.table({"place": ids, "log_factor": logs}))
        for ids, logs in zip(categories, log_factors)
    ]
    return _RakingResult(
        factor_tables, float(tokens @ rates), float(rates.max()), float(gap)
    )


def _rake_distributed(
    cells: DataFrame, columns: range, budget: float, tolerance: float, max_sweeps: int
) -> _RakingResult:
    """Run the algorithm of :func:`_rake_in_memory` in Spark, with one aggregation and join per column per iteration.

    Each cell row stores the log factors of its values.
    """
    cells, checkpointer = cells.withColumns(
        {f"log{i}": lit(0.0) for i in columns}
    ), IterationCheckpointer(cells.sparkSession)
    rate = _sampling_rate(sum(col(f"log{i}") for i in columns))
    expected_tokens = F.sum(col("tokens") * rate)

    def target_tokens(at: int) -> Column:
        return budget * F.max(f"share{at}")

    def compute_gap(at: int) -> DataFrame:
        residuals = cells.groupBy(f"place{at}").agg(
            (expected_tokens - target_tokens(at)).alias("miss")
        )
        return residuals.agg(
            ((F.sum(F.abs("miss")) + F.abs(F.sum("miss"))) / (2 * budget)).alias("gap")
        )

    for _ in range(max_sweeps):
        for i in columns:
            steps = cells.groupBy(f"place{i}").agg(
                zeroifnull(ln(try_divide(target_tokens(i), expected_tokens))).alias(
                    "step"
                )
            )
            updated = lookup_join(cells, steps, [f"place{i}"]).withColumn(
                f"log{i}", col(f"log{i}") + col("step")
            )
            with checkpointer.next_pass():
                cells = materialize(updated.drop("step"))
        gap = max(
            row.gap
            for row in reduce(DataFrame.union, map(compute_gap, columns)).collect()
        )
        if gap <= tolerance:
            break
    factor_tables = [
        cells.groupBy(f"place{i}").agg(F.max(f"log{i}")).toDF("place", "log_factor")
        for i in columns
    ]
    return _RakingResult(
        factor_tables, *cells.agg(expected_tokens, F.max(rate)).first(), gap
    )


def _sampling_rate(log_rate: Column) -> Column:
    return exp(least(log_rate, lit(0.0)))


def _build_factors(weights: DataFrame, logs: DataFrame) -> SamplingFactors:
    log_factor = coalesce("log_factor", lit(-np.inf)).alias("log_factor")
    default = coalesce(
        F.max(when(col("value").isNull(), col("log_factor"))), lit(-np.inf)
    )
    factor_table, metrics = materialize_with_metrics(
        lookup_join(weights, logs, ["place"]).select("value", log_factor), rest=default
    )
    return SamplingFactors(factor_table, metrics["rest"])


def tempered_weights(
    docs: DataFrame,
    column: str,
    exponent: float,
    most_boost: float = 1.5,
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Compute temperature-scaled shares, proportional to each value's token count raised to ``exponent``.

    Every ``value`` that has tokens, including null, gets its share as its ``weight``. Shares are capped at
    ``most_boost`` times the original share, since a single rare value could otherwise force a tiny sample.
    """
    token_counts = docs.where(col(tokens_column) > 0).groupBy(
        col(column).cast("string").alias("value")
    )
    token_counts = token_counts.agg(F.sum(tokens_column).cast("double").alias("tokens"))
    weight = col("tokens") ** exponent
    token_counts, metrics = materialize_with_metrics(
        token_counts, tokens=F.sum("tokens"), weight=F.sum(weight)
    )
    if not metrics["rows"]:
        return token_counts.toDF("value", "weight")
    cap = most_boost * col("tokens") / metrics["tokens"]
    scale = 1 / metrics["weight"]
    prev_capped_count = 0
    # Redistribute the excess from capped values to the rest. This may push more values over their cap, so iterate.
    while True:
        exceeds_cap = scale * weight > cap
        capped_count, capped_share, uncapped_weight = token_counts.agg(
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, cap)),
            F.sum(when(~exceeds_cap, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return token_counts.select(
                "value", least(scale * weight, cap).alias("weight")
            )
        scale = (1 - capped_share) / uncapped_weight
        prev_capped_count = capped_count


def token_count_and_topic(text: Column | str, num_topics: int = 8) -> Column:
    """Return a struct of ``n_tokens`` (whitespace-delimited words) and ``topic``, for corpora without these columns.

    The topic is the text's keyword hashed into one of ``num_topics`` buckets. The keyword is the most frequent word of
    at least five bytes, with ties broken by first occurrence. The topic is null if there is no such word. The session's
    Python workers must already be set up.
    """

    def extract_features(content: bytes) -> tuple[int, str | None]:
        words = content.lower().split()
        keywords = Counter(
            [word for word in words if len(word) >= _MIN_KEYWORD_LENGTH]
        ).most_common(1)
        return len(words), (
            f"topic{xxh3_64_intdigest(keywords[0][0]) % num_topics}"
            if keywords
            else None
        )

    def extract_features_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_features, texts.to_pylist()),
            pa.struct({"n_tokens": pa.int64(), "topic": pa.string()}),
        )

    return arrow_udf(extract_features_batch, "n_tokens long, topic string")(
        text_or_empty(text).cast("binary")
    )
