"""Per-group operations that stay distributed when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snowline.functions import exprs
from snowline.runtime import (
    broadcast_if_small,
    materialize,
    force_shuffle_join,
    get_task_count,
)

_ROWS_PER_SALT_BUCKET = 256


def aggregate_structs(
    df: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Group by `keys` and apply SQL aggregates that include the `min` or `max` of a struct.

    Spark uses sort-based aggregation for these. Grouping by a hash of the keys first avoids most full-row comparisons.
    """
    grouped = df.groupBy(*exprs(f"xxhash64({', '.join(keys)}) AS key_hash", *keys))
    return grouped.agg(*exprs(*aggregates)).drop("key_hash")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from each group's first row, sorted by the SQL expressions in `order` (ascending, nulls first).

    Partial aggregation reduces each group to one row per task before the shuffle.
    """
    sort_exprs = (
        expr if expr in columns else f"{expr} AS order_{index}"
        for index, expr in enumerate(order)
    )
    fields = ", ".join(dict.fromkeys([*sort_exprs, *columns]))
    first_rows = aggregate_structs(df, keys, f"min(struct({fields})) AS best")
    return first_rows.selectExpr(*keys, *(f"best.{name}" for name in columns))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Add group-level SQL aggregates to each row, avoiding a window that would move a whole group to one task."""
    return df.join(
        broadcast_if_small(df.groupBy(*keys).agg(*exprs(*aggregates))), list(keys)
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys` when both sides may be skewed on the same key, such as a dense map tile.

    Left rows with a skewed key are split into salt buckets of a few hundred rows, and right rows are replicated to
    every bucket, spreading the output over many tasks. Adaptive query execution misses this skew because it only
    considers size in bytes.
    """
    left = materialize(left)
    bucket_counts = left.groupBy(*keys).agg(
        *exprs(f"ceil(count(*) / {_ROWS_PER_SALT_BUCKET}) AS lanes")
    )
    skewed_keys = broadcast_if_small(bucket_counts.filter("lanes > 1"))
    num_buckets = "coalesce(lanes, 1)"

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = df.join(skewed_keys, list(keys), "left").selectExpr(
            *df.columns, f"{salt_expr} AS lane"
        )
        return salted.repartition(get_task_count(df.sparkSession), *keys, "lane")

    salted_left = add_salt(left, f"pmod(xxhash64(*), {num_buckets})")
    salted_right = add_salt(right, f"explode(sequence(0, {num_buckets} - 1))")
    return salted_left.join(force_shuffle_join(salted_right), [*keys, "lane"]).drop(
        "lane"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first `limit` rows, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return df.selectExpr("*", f"{row_number} AS {rank_column}").filter(
        f"{rank_column} <= {limit:d}"
    )


def number_rows(
    df: DataFrame, key: str, order: Sequence[str], rank_column: str
) -> DataFrame:
    """Number all rows of each group from 1 by the ascending SQL expressions in `order`, which must have no ties.

    Range partitioning spreads a large group over consecutive partitions. Rows are numbered within each partition,
    and only the per-partition row counts go through a window to compute the offsets.
    """
    ordered = materialize(
        df.orderBy(*exprs(key, *order)).selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    offsets = (
        ordered.groupBy(key, "part")
        .agg(*exprs("count(*) AS size", "max(serial) AS last"))
        .selectExpr(
            key,
            "part",
            f"sum(size) OVER (PARTITION BY {key} ORDER BY part) - last AS shift",
        )
    )
    with_offsets = ordered.join(broadcast_if_small(offsets), [key, "part"])
    return with_offsets.selectExpr(*df.columns, f"int(serial + shift) AS {rank_column}")
