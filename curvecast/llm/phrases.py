"""Find the strongest collocations in each language.

Most n-grams in a corpus are rare, so they are counted by fingerprint to avoid shuffling their text:

1. Each batch of texts emits a fingerprint, a partial count and a pointer to one occurrence for each distinct phrase.
2. The counts are summed by fingerprint. Hash collisions can only overcount, so no frequent phrase is lost here.
3. Pointers with frequent fingerprints are cogrouped with their documents to extract the phrase text. Aggregating
   again by text resolves any collisions, so all counts are exact.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.kernels.batches import runs
from curvecast.llm import fingerprints
from curvecast.llm.frames import deduplicate_by_id, iter_text_chunks, text_or_empty
from curvecast.operators.skew import SkewAwareLookup, with_row_number
from curvecast.session import checkpoint, checkpoint_and_release

SCORE_SCALE = 1_000_000
# A batch has about a million partial counts, and a cell (a compressed block of them) needs about a hundred for
# compression to be worthwhile.
MOST_CELLS = 8192

_BUCKETS_PER_TASK = 16
_CELL_SCHEMA = "home int, number bigint, tallies binary"
# A prime and one of its primitive roots.
_MODULUS, _MULTIPLIER = 2**31 - 1, 950_706_376


@dataclass(frozen=True)
class PhraseSettings:
    """Settings for phrase mining.

    Candidates have 2 to ``most_words`` words and occur at least ``least_count`` times in their language. A candidate
    is dropped if a single longer one accounts for at least ``nested_percent`` of its occurrences. ``top`` limits the
    results per language. ``batch_bytes`` is the amount of text counted per batch and affects only performance.
    """

    most_words: int = 4
    least_count: int = 30
    nested_percent: int = 80
    top: int = 2000
    batch_bytes: int = 4 * 2**20

    def __post_init__(self):
        if (
            not 2 <= self.most_words <= 127
            or min(self.least_count, self.top, self.batch_bytes) < 1
        ):
            raise ValueError(
                "most_words must lie in 2..127, and least_count, top and batch_bytes be positive"
            )


def _doc_partition_id(
    doc_id: Column | np.ndarray, num_partitions: int
) -> Column | np.ndarray:
    """Hash ids to partitions identically in Spark and NumPy, so pointers can be routed to their documents in bulk."""
    return (doc_id % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % num_partitions


def cell_spans(num_buckets: int) -> list[int]:
    """Return the number of buckets per cell for each shuffle stage, limiting a batch's fan-out to ``MOST_CELLS``.

    With 4 MB batches, one shuffle handles 32 GB of text and two handle 256 TB.
    """
    num_shuffles = next(
        count for count in itertools.count(1) if MOST_CELLS**count >= num_buckets
    )
    fan_out = next(
        count for count in itertools.count(1) if count**num_shuffles >= num_buckets
    )
    return [fan_out**power for power in reversed(range(num_shuffles))]


def _shuffle_to_buckets(cells: DataFrame, num_buckets: int) -> DataFrame:
    """Shuffle and split cells packed at the first of the ``cell_spans`` until each covers a single bucket."""
    for span, next_span in itertools.pairwise(cell_spans(num_buckets)):
        num_salts = math.ceil(span / _BUCKETS_PER_TASK)
        # A retried task may pack its counts into different cells, so salt by partition id rather than by cell.
        salted = cells.withColumn(
            "relay", F.col("home") * num_salts + F.spark_partition_id() % num_salts
        )
        repartitioned = salted.repartitionById(
            math.ceil(num_buckets / span) * num_salts, "relay"
        )
        cells = repartitioned.mapInArrow(
            functools.partial(fingerprints.regroup_cells, span=next_span), _CELL_SCHEMA
        )
    return cells


def _build_frequent_count_cells(
    texts: DataFrame, num_buckets: int, num_tasks: int, settings: PhraseSettings
) -> DataFrame:
    """Build cells of the partial counts of frequent fingerprints, with their document partition id as ``home``."""
    span = cell_spans(num_buckets)[0]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in iter_text_chunks(batches, settings.batch_bytes):
            yield fingerprints.pack_cells(
                fingerprints.count_phrases(docs, settings.most_words, num_buckets), span
            )

    def filter_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            (bucket, batch[rows])
            for batch in batches
            for bucket, rows in runs(batch["home"])
        )
        for _, bucket_slices in itertools.groupby(slices, lambda pair: pair[0]):
            partial_counts = fingerprints.unpack_cells(
                cells for _, cells in bucket_slices
            )
            for frequent in fingerprints.filter_frequent_counts(
                partial_counts, settings.least_count
            ):
                # The fingerprints are no longer needed, so zero them to improve compression.
                frequent["fingerprint"], frequent["home"] = 0, _doc_partition_id(
                    frequent["doc_id"], num_buckets
                )
                yield fingerprints.pack_cells(frequent, span)

    by_bucket = _shuffle_to_buckets(
        texts.mapInArrow(compute_partial_counts, _CELL_SCHEMA), num_buckets
    ).repartitionById(num_tasks, "home")
    return _shuffle_to_buckets(
        by_bucket.sortWithinPartitions("home").mapInArrow(
            filter_frequent, _CELL_SCHEMA
        ),
        num_buckets,
    )


def _extract_partition_phrases(docs: pa.Table, cells: pa.Table) -> pa.Table:
    partial_counts = (
        fingerprints.from_cells(cells)
        if len(cells)
        else np.zeros(0, fingerprints.COUNT_DTYPE)
    )
    doc_indices = pd.Index(docs["doc_id"].to_numpy()).get_indexer(
        partial_counts["doc_id"]
    )
    phrases = fingerprints.extract_phrases(
        docs["text"].combine_chunks(),
        doc_indices,
        partial_counts["position"],
        partial_counts["words"],
    )
    return pa.table(
        {
            "lang": docs["lang"].take(doc_indices),
            "phrase": phrases,
            "count": partial_counts["count"].copy(),
        }
    )


def find_frequent_phrases(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` of up to ``most_words`` words with a ``count`` of at least ``least_count``.

    Words are split on spaces and tabs, ASCII letters are lowercased, and phrases never span any of ``.,;:!?`` or a
    line break. Occurrences may overlap. The empty phrase holds the total word count of its language.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    texts = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), language
        )
    )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Each fingerprint bucket gets about one batch of partial counts, and each document partition one batch of text.
    num_buckets = math.ceil((text_bytes + 1) / settings.batch_bytes)
    # Each task pre-aggregates the phrases of all its document partitions before the shuffle.
    num_tasks = max(
        math.ceil(num_buckets / _BUCKETS_PER_TASK),
        min(num_buckets, docs.sparkSession.sparkContext.defaultParallelism),
    )
    cells = checkpoint_and_release(
        _build_frequent_count_cells(texts, num_buckets, num_tasks, settings)
    )

    bucketed_texts = texts.withColumn(
        "home", _doc_partition_id(F.col("doc_id"), num_buckets).cast("int")
    )
    grouped_texts, grouped_cells = (
        df.repartition(num_tasks, "home").groupBy("home")
        for df in (bucketed_texts, cells)
    )
    extracted = grouped_texts.cogroup(grouped_cells).applyInArrow(
        _extract_partition_phrases, "lang string, phrase string, count int"
    )
    exact_counts = extracted.groupBy("lang", "phrase").agg(
        F.sum("count").alias("count")
    )
    return exact_counts.where(F.col("count") >= settings.least_count)


def _subphrase(first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def _filter_nested_phrases(
    candidates: DataFrame, settings: PhraseSettings
) -> DataFrame:
    """Drop each candidate if a single longer one accounts for at least ``nested_percent`` of its occurrences."""
    num_words = F.size("words")
    length = F.col("length")
    subphrases = (
        candidates.where(num_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), num_words - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), num_words - length + 1)))
        .groupBy("lang", _subphrase(F.col("first"), length).alias("phrase"))
        .agg(F.max("a").cast("decimal(19, 0)").alias("outer"))
    )
    is_nested = 100 * F.col("outer") >= settings.nested_percent * F.col("a").cast(
        "decimal(19, 0)"
    )
    return candidates.join(subphrases, ["lang", "phrase"], "left").where(
        ~F.coalesce(is_nested, F.lit(False))
    )


def score_phrases(
    counts: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Score and rank phrases as described in ``find_collocations``.

    ``counts`` is the materialised output of ``find_frequent_phrases``, which includes every subphrase of a candidate.
    """
    candidates = counts.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    num_words = F.size("words")
    split_point = F.col("cut")
    splits = (
        _filter_nested_phrases(candidates.where(num_words > 1), settings)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), num_words - 1)))
        .select(
            "lang",
            "phrase",
            "a",
            "cut",
            _subphrase(1, split_point).alias("head"),
            _subphrase(split_point + 1, num_words).alias("tail"),
        )
    )
    # The join keys are skewed: a common word begins or ends a large share of all candidates.
    for key_col, count_col in (("head", "l"), ("tail", "r")):
        splits = SkewAwareLookup(
            counts.toDF("lang", key_col, count_col), "lang", key_col
        ).attach_to(splits, "phrase", "inner")
    dice = F.expr(
        f"(2 * {SCORE_SCALE} * CAST(a AS decimal(19, 0))) DIV (CAST(l AS decimal(19, 0)) + r)"
    ).alias("score")
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(dice, "cut", "l", "r")).alias("weakest")
    )
    scored = checkpoint(
        min_scores.selectExpr(
            "lang", "phrase", "a", "weakest.*", "-weakest.score AS worse", "-a AS rarer"
        )
    )
    ranked = with_row_number(
        scored, ["lang"], ["worse", "rarer", "phrase"], "rank"
    ).where(F.col("rank") <= settings.top)
    totals = counts.where("phrase = ''").selectExpr("lang", "count AS n")
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def find_collocations(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return the ``top`` collocations per ``lang``, using ``find_frequent_phrases`` on the full texts.

    ``a`` is the count of the ``phrase`` and ``n`` is the word count of its language. ``score`` is the minimum Dice
    coefficient ``2a / (l + r)`` over all two-way splits, in integer millionths. ``l`` and ``r`` are the counts of the
    left and right parts at the first split with that score. ``rank`` starts at 1 and is ordered by score descending,
    then ``a`` descending, then the phrase's bytes.

    A null language becomes ``und`` and a null text is treated as empty. Empty input yields empty output. Rows with a
    null id are dropped, and rows are deduplicated by id, keeping the maximum text. Extra columns are ignored,
    regardless of their names.
    """
    return score_phrases(
        checkpoint_and_release(find_frequent_phrases(docs, settings)), settings
    )
