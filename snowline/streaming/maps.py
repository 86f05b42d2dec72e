"""Streaming jobs over incoming annual records."""

from pyspark.sql import DataFrame, SparkSession

from snowline.operators.archive import POINT_SERIES, filter_dated_files
from snowline.operators.change import compute_period_change
from snowline.operators.land import LandMask
from snowline.runtime import materialize
from snowline.sources.inputs import read_input
from snowline.streaming.feed import Feed, StreamJob

# The output is partitioned into y bands of this height, so a regional update rewrites only the affected partitions.
_BAND_M = 100_000


def stream_change_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Incrementally update the change map from two running sums per point and metric, without rescanning history."""
    job = StreamJob(spark, "live_change_map", output_dir)
    land = LandMask(read_input(spark, input_dir, "land"))
    changes = compute_period_change(
        filter_dated_files(job.open(input_dir, "grid_annual", feed)), POINT_SERIES
    )
    changes = changes.selectExpr(
        "* EXCEPT (baseline, latest)", f"floor(y / {_BAND_M}) AS band"
    )
    table = job.table(changes, "band")
    # Materialize to evaluate every partition, as the state store requires, even if the land side of the join is empty.
    job.for_each_batch(
        changes,
        lambda batch_df, _: table.upsert(
            land.dry_points(materialize(batch_df)), POINT_SERIES
        ),
    )
    return table.read().drop("band")
