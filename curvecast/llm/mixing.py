"""Mix sources with temperature sampling and order the result for training.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional to size), then
normalised. Its token budget is filled epoch by epoch, reshuffling its document blocks each time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvecast.llm.frames import deduplicate_by_id, make_text_udf, text_or_empty
from curvecast.llm.words import Words
from curvecast.operators.skew import (
    SkewAwareLookup,
    broadcast_if_small,
    with_row_number,
    with_prefix_sum,
)
from curvecast.session import checkpoint

_BISECTION_STEPS = 50
_DEFAULT_FLATTENING = 0.75


@dataclass(frozen=True)
class MixSettings:
    """Settings for flattening source weights until their entropy is ``target_entropy`` times that of uniform weights.

    The default target is three quarters of the way from the corpus entropy to the uniform entropy.
    Flattening stops early if a source would exceed ``max_epochs`` epochs. ``total_tokens`` is the mixture size,
    which defaults to the corpus size and is capped at ``max_epochs`` times the corpus size.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    total_tokens: int | None = None
    block_documents: int = 32
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= (self.target_entropy or 0) <= 1
            or self.max_epochs <= 0
            or self.block_documents < 1
        ):
            raise ValueError(
                "target_entropy must lie in [0, 1], and max_epochs and block_documents be positive"
            )


class Temperature(NamedTuple):
    """A source of ``n`` tokens has the weight ``n ** exponent / normaliser`` in a mixture of ``total_tokens``."""

    exponent: float
    normaliser: float
    total_tokens: float


def _bisect_nearest_feasible(
    is_feasible: Callable[[float], bool], wanted: float, safe: float
) -> float:
    """Find the feasible value closest to ``wanted`` by bisection, assuming ``safe`` is feasible."""
    if is_feasible(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (wanted + safe) / 2
        wanted, safe = (wanted, midpoint) if is_feasible(midpoint) else (midpoint, safe)
    return safe


def choose_temperature(
    sizes: np.ndarray, counts: np.ndarray, settings: MixSettings
) -> Temperature:
    """Choose the sampling temperature given ``counts[i]`` sources of ``sizes[i]`` tokens each."""
    if not len(sizes):
        return Temperature(1.0, 1.0, 0.0)
    corpus_size = float(sizes @ counts)
    total_tokens = min(
        corpus_size if settings.total_tokens is None else settings.total_tokens,
        settings.max_epochs * corpus_size,
    )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ counts

    def meets_entropy_target(exponent: float) -> bool:
        if settings.target_entropy is None:
            return entropy(exponent) >= entropy(1) + _DEFAULT_FLATTENING * (
                entropy(0) - entropy(1)
            )
        return entropy(exponent) >= settings.target_entropy * entropy(0)

    def meets_epoch_limit(exponent: float) -> bool:
        return (total_tokens * weights(exponent) / sizes).max() <= settings.max_epochs

    exponent = _bisect_nearest_feasible(
        meets_epoch_limit,
        wanted=_bisect_nearest_feasible(meets_entropy_target, wanted=1.0, safe=0.0),
        safe=1.0,
    )
    return Temperature(exponent, float(sizes**exponent @ counts), float(total_tokens))


def compute_source_budgets(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the ``weight``, token ``budget``, ``epochs`` and ``blocks`` for each ``origin`` in ``doc_sizes``."""
    sources = checkpoint(
        doc_sizes.groupBy("origin").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("size")
        )
    )
    # Safe to collect for any number of sources: n tokens allow fewer than sqrt(2n) distinct sizes.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    temperature = choose_temperature(
        *(column.to_numpy().astype(float) for column in histogram.columns), settings
    )
    weight = F.pow("size", temperature.exponent) / temperature.normaliser
    budget = F.round(weight * temperature.total_tokens).cast("bigint")
    return sources.select(
        "origin",
        weight.alias("weight"),
        F.lit(temperature.exponent).alias("exponent"),
        budget.alias("budget"),
        F.ceil(budget / F.col("size")).cast("int").alias("epochs"),
        F.ceil(F.col("documents") / settings.block_documents).alias("blocks"),
    )


def _count_doc_tokens(docs: DataFrame, tokens: Column | None) -> DataFrame:
    if tokens is None:
        tokens = make_text_udf(lambda texts: pa.array(Words(texts).counts), "bigint")(
            text_or_empty()
        )
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("bigint"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        F.greatest(tokens.cast("bigint"), F.lit(1)).alias("n_tokens"),
    )


def build_mixture(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Build a training mixture over the ``source`` column, with one row for each time a document is sampled.

    ``tokens`` gives the document length and defaults to the word count. The output has ``doc_id``, ``source``,
    ``n_tokens``, a 0-based ``epoch``, the source ``weight``, the ``exponent`` and a 1-based ``position``. Positions
    interleave blocks so that all sources consume their budgets at the same relative rate. A document is included if
    its midpoint is within the budget, so each source misses its budget by at most half a document, and sample counts
    of documents within a source differ by at most one.

    Null is treated as a regular source. Null or empty texts count as one token, and long texts are not truncated.
    Empty input gives empty output. Rows with a null id are dropped, and duplicate ids are resolved by keeping the row
    with the maximum text. The result depends on ``seed`` but not on row order or partitioning. Extra columns are
    ignored regardless of their names.
    """
    seed = F.lit(settings.seed)
    doc_sizes = checkpoint(_count_doc_tokens(docs, tokens))
    with_budgets = (
        SkewAwareLookup(compute_source_budgets(doc_sizes, settings), "origin")
        .attach_to(doc_sizes, "doc_id")
        .filter("budget > 0")
    )
    block_window = Window.partitionBy("origin", "block").orderBy(
        F.xxhash64("doc_id", seed), "doc_id"
    )
    block_assignments = checkpoint(
        with_budgets.withColumn(
            "block", F.pmod(F.xxhash64(seed, "doc_id"), F.col("blocks"))
        ).withColumn("within", F.sum("n_tokens").over(block_window) - F.col("n_tokens"))
    )

    block_epochs = (
        block_assignments.groupBy("origin", "block", "epochs")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("draw", F.xxhash64(seed, "origin", "epoch", "block"))
    )
    block_offsets = with_prefix_sum(
        block_epochs, ["origin"], ["epoch", "draw", "block"], "size", "offset"
    )
    samples = checkpoint(
        block_assignments.join(
            block_offsets.select("origin", "block", "epoch", "offset", "size"),
            ["origin", "block"],
        )
        .filter("2 * (offset + within) + n_tokens <= 2 * budget")
        .withColumn("pace", F.expr("(offset + least(offset + size, budget)) / budget"))
    )
    ordered = with_row_number(
        samples, [], ["pace", "origin", "offset", "within"], "position"
    )
    return ordered.select(
        "doc_id", "origin.source", "n_tokens", "epoch", "position", "weight", "exponent"
    )


def mix_sources(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Resample and order rows according to ``build_mixture``, preserving all columns regardless of name."""
    docs = deduplicate_by_id(docs)
    samples = broadcast_if_small(
        checkpoint(build_mixture(docs, settings, tokens).select("doc_id", "position"))
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(samples, "doc_id")
        .orderBy("position")
        .select("row.*")
    )
