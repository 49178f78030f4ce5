"""Fit latent factors for visitors and tickers using alternating least squares (ALS) on implicit feedback.

The model follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", 2008. Spark's
built-in ALS solves each key in a single task, which a hot key such as a crawler or a popular ticker would overload.
A key's normal equations are sums over its interactions, so this implementation aggregates them across any number
of tasks and behaves the same at any scale.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvecast.kernels.batches import to_arrow_array, to_matrix
from curvecast.operators.skew import ROWS_PER_SALT_BUCKET, KeySalter
from curvecast.session import checkpoint

NUM_FACTORS = 12

_ALS_ITERATIONS = 6
_CONFIDENCE = 5.0
_REG_PARAM = 0.5
# Factors are quantized to multiples of this step so that sums of their products do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-20


def _aggregate_moments(df: DataFrame, key: str) -> DataFrame:
    """Sum the outer products of ``(1, *taste)`` per ``key`` into ``sums``. Rows with equal keys should be adjacent."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = np.pad(
                to_matrix(batch["taste"]), ((0, 0), (1, 0)), constant_values=1
            )
            key_runs = pc.run_end_encode(batch[key])
            outer_products = (terms[:, :, None] * terms[:, None, :]).reshape(
                len(batch), -1
            )
            sums = np.add.reduceat(
                outer_products, [0, *key_runs.run_ends.to_pylist()[:-1]]
            )
            yield pa.record_batch({key: key_runs.values, "sums": to_arrow_array(sums)})

    partial_sums = df.select(key, "taste").mapInArrow(
        compute_partial_sums, f"{df.select(key).schema.toDDL()}, sums array<double>"
    )
    return partial_sums.groupBy(key).agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )


def _solve_factors(
    interaction_factors: DataFrame, fixed_factors: DataFrame, key: str
) -> DataFrame:
    """Solve for each ``key``'s factors by least squares, holding the other side's ``fixed_factors`` constant.

    ``interaction_factors`` contains the interactions joined to those fixed factors.
    """
    dim = NUM_FACTORS + 1
    gram_matrix = np.reshape(
        _aggregate_moments(fixed_factors.withColumn("all", F.lit(0)), "all").first()[
            "sums"
        ],
        (dim, dim),
    )[1:, 1:]

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        moments = to_matrix(sums).reshape(-1, dim, dim)
        lhs = (
            gram_matrix
            + _CONFIDENCE * moments[:, 1:, 1:]
            + _REG_PARAM * moments[:, :1, :1] * np.eye(NUM_FACTORS)
        )
        return to_arrow_array(
            np.rint(
                np.linalg.solve(lhs, (1 + _CONFIDENCE) * moments[:, 1:, :1])[..., 0]
                / _QUANTIZATION_STEP
            )
            * _QUANTIZATION_STEP
        )

    count = F.col("sums")[0].cast("bigint").alias("n_interests")
    return checkpoint(
        _aggregate_moments(interaction_factors, key).select(
            key, count, solve("sums").alias("taste")
        )
    )


def fit_latent_factors(
    interactions: DataFrame, seed: int = 1, rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return visitor and ticker DataFrames, each with ``n_interests`` and a ``taste`` factor vector.

    ``interactions`` must be materialized and deduplicated. Hot keys are salted into buckets of about
    ``rows_per_lane`` rows, which does not affect the result.
    """
    opposite_keys = {"visitor_id": "ticker", "ticker": "visitor_id"}
    salters = {
        key: KeySalter(interactions, key, rows_per_lane=rows_per_lane)
        for key in opposite_keys
    }
    for key, other_key in opposite_keys.items():
        interactions = salters[key].spread(interactions, other_key, f"{key}_lane")

    random_ints = [
        F.xxhash64("ticker", F.lit(seed), F.lit(i)) % round(0.5 / _QUANTIZATION_STEP)
        for i in range(NUM_FACTORS)
    ]
    initial_factors = F.array(*(value * _QUANTIZATION_STEP for value in random_ints))
    factors = {
        "ticker": checkpoint(
            interactions.select("ticker")
            .distinct()
            .withColumn("taste", initial_factors)
        )
    }
    for key, other_key in [*opposite_keys.items()] * _ALS_ITERATIONS:
        replicated_factors = salters[other_key].repeat(
            factors[other_key], f"{other_key}_lane"
        )
        joined = interactions.join(
            replicated_factors, [other_key, f"{other_key}_lane"]
        ).repartition(key, f"{key}_lane")
        factors[key] = _solve_factors(
            joined.sortWithinPartitions(key), factors[other_key], key
        )
    return factors["visitor_id"], factors["ticker"]
