"""Window functions and joins that keep tasks balanced under data skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from curvecast.session import checkpoint

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT_BUCKET = 200_000
MAX_SALTED_KEYS = 10_000


def _range_partition_with_carry(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_exprs: list[Column],
    carry_fn: Callable[[str], Column],
) -> DataFrame:
    """Range-partition the rows so that a hot key spans many partitions, and add ``_slice`` and ``_carried<n>``.

    ``_slice`` is the partition ID. ``_carried<n>`` applies ``carry_fn`` to the results of ``agg_exprs[n]`` from the
    key's preceding partitions. Only a partition's first key can appear in preceding partitions, so at most one row
    per partition is broadcast. The checkpoint keeps the partition boundaries stable.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = [f"_carried{i}" for i in range(len(agg_exprs))]
    carry_values = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(agg_expr.alias(name) for agg_expr, name in zip(agg_exprs, carry_cols)))
        .withColumns(
            {name: carry_fn(name).over(preceding_window) for name in carry_cols}
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in carry_cols))
    )
    # Hash partitioning could colocate several ranges of a hot key again, so repartition by ID for one task per range.
    repartitioned = partitioned.repartitionById(
        (partitioned.agg(F.max("_slice")).first()[0] or 0) + 1, "_slice"
    )
    return repartitioned.join(F.broadcast(carry_values), [*keys, "_slice"], "left")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Compute ``row_number`` over non-null ``keys``, splitting hot keys across tasks."""
    partitioned = _range_partition_with_carry(df, keys, order, [F.count("*")], F.sum)
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    return partitioned.select(
        *df.columns,
        (local_row_number + F.coalesce("_carried0", F.lit(0))).alias(output_col),
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``lag`` over non-null ``keys``, splitting hot keys across tasks.

    Adds a ``previous`` struct with the given columns from the previous row; it is null for each key's first row.
    """
    value = F.struct(*columns)
    partitioned = _range_partition_with_carry(
        df, keys, order, [F.max_by(value, F.struct(*order))], F.last
    )
    local_lag = F.lag(value).over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    return partitioned.select(
        *df.columns, F.coalesce(local_lag, "_carried0").alias("previous")
    )


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each named value over non-null ``keys``, splitting hot keys across tasks."""
    partitioned = _range_partition_with_carry(
        df, keys, order, [F.sum(value) for value in values.values()], F.sum
    )
    preceding_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        (
            F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            + F.coalesce(f"_carried{i}", F.lit(0))
        ).alias(name)
        for i, (name, value) in enumerate(values.items())
    ]
    return partitioned.select(*df.columns, *prefix_sums)


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Apply :func:`with_prefix_sums` to a single column."""
    return with_prefix_sums(df, keys, order, **{output_col: F.col(value_col)})


def _is_small(table: DataFrame, max_bytes: int) -> bool:
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 16 * (
        len(table.columns) + 2
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``table`` if its estimated size is within the threshold.

    Larger tables fall back to a shuffle join, so use this only for joins without hot keys.
    """
    return F.broadcast(table) if _is_small(table, BROADCAST_BYTES) else table


def count_matching_rows(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return a skew-safe row ``count`` for each key in ``df`` that appears in the materialized ``lookup_keys``."""
    keys = lookup_keys.columns
    if _is_small(lookup_keys, BROADCAST_BYTES):
        return (
            df.join(F.broadcast(lookup_keys), keys, "left_semi").groupBy(*keys).count()
        )
    return df.groupBy(*keys).count().join(lookup_keys, keys, "left_semi")


def _hash_salt(num_buckets: Column, salt_by: str) -> Column:
    return F.pmod(F.xxhash64(salt_by), num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))


class KeySalter:
    """Salts only the hot keys of a materialized DataFrame, with a bucket count proportional to each key's row count."""

    def __init__(
        self, df: DataFrame, *keys: str, rows_per_lane: int = ROWS_PER_SALT_BUCKET
    ):
        self._key = F.xxhash64(*keys)
        self._frequent = checkpoint(
            df.groupBy(self._key.alias("_frequent"))
            .agg(F.ceil(F.count("*") / rows_per_lane).alias("_lanes"))
            .filter(F.col("_lanes") > 1)
            .orderBy(F.desc("_lanes"), "_frequent")
            .limit(MAX_SALTED_KEYS)
        )

    def spread(self, df: DataFrame, salt_by: str, output_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets. The ``salt_by`` column must vary within a hot key."""
        return self._with(
            df, _hash_salt(F.coalesce("_lanes", F.lit(1)), salt_by).alias(output_col)
        )

    def repeat(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with(
            df, _explode_salts(F.coalesce("_lanes", F.lit(1))).alias(output_col)
        )

    def _with(self, df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(
            F.broadcast(self._frequent), self._key == F.col("_frequent"), "left"
        )
        return with_bucket_counts.select(*df.columns, salt)


class SkewAwareLookup:
    """A lookup table with few rows per key, for joining to a DataFrame with skewed join keys.

    Its size is estimated once with a Spark action, so the table should be materialized or checkpointed.
    Small tables are broadcast; larger ones use a salted join.
    """

    def __init__(
        self,
        table: DataFrame,
        *keys: str,
        broadcast_bytes: int | None = None,
        rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    ):
        self._is_small = _is_small(
            table, BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
        )
        self._table = table
        self._keys = list(keys)
        self._rows_per_lane = rows_per_lane

    def attach_to(self, df: DataFrame, salt_by: str, how: str = "left") -> DataFrame:
        """Join the lookup table to ``df`` (``left`` or ``inner``). ``salt_by`` must vary within a hot key."""
        if self._is_small:
            return df.join(F.broadcast(self._table), self._keys, how)
        df = checkpoint(df)
        salter = KeySalter(df, *self._keys, rows_per_lane=self._rows_per_lane)
        salted = salter.spread(df, salt_by, "_lane")
        replicated = salter.repeat(self._table, "_lane")
        return salted.join(replicated, [*self._keys, "_lane"], how).drop("_lane")


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ids: tuple[str, str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: tuple[int, int],
) -> DataFrame:
    """Cogroup both sides by ``keys`` and apply ``function`` to tiles of about ``tile_rows`` rows from each side.

    Larger keys are split into a grid of tiles by hashing the two ``ids`` columns, so each left/right row pair
    appears in exactly one tile. Both sides are read twice. One row per key is broadcast, so the caller must
    bound the key cardinality.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    grid_sizes = (
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_left") / tile_rows[0]).alias("_rows"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows[1]).alias("_columns"),
        )
        .filter(F.least("_rows", "_columns") > 0)
    )
    num_grid_rows = F.col("_rows")
    num_grid_cols = F.col("_columns")

    def group_by_tile(df: DataFrame, grid_row: Column, grid_col: Column) -> GroupedData:
        with_coords = (
            df.join(F.broadcast(grid_sizes), keys)
            .withColumn("_row", grid_row)
            .withColumn("_column", grid_col)
        )
        # A single numeric grouping key enables Spark's radix sort, which avoids accessing the wide rows.
        with_tile_id = with_coords.select(
            *df.columns, F.xxhash64(*keys, "_row", "_column")
        )
        # Re-alias every column to avoid ambiguous references when both sides derive from the same DataFrame.
        return with_tile_id.toDF(*df.columns, "_tile").groupBy("_tile")

    return (
        group_by_tile(
            left, _hash_salt(num_grid_rows, ids[0]), _explode_salts(num_grid_cols)
        )
        .cogroup(
            group_by_tile(
                right, _explode_salts(num_grid_rows), _hash_salt(num_grid_cols, ids[1])
            )
        )
        .applyInArrow(function, schema)
    )
