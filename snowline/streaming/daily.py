"""Streaming jobs over incoming daily readings."""

from pyspark.sql import DataFrame, SparkSession

from snowline.climate import VARIABLES
from snowline.functions import exprs
from snowline.functions.numbers import nan_to_null, round_half_even
from snowline.functions.times import decade, year_month
from snowline.operators import readings, snow
from snowline.operators.archive import ANNUAL_KEY
from snowline.operators.long_tables import one_per_key
from snowline.operators.metrics import yearly_metrics
from snowline.operators.readings import READING_KEY
from snowline.operators.zone_cells import ZoneCells
from snowline.plans.population import read_ranked_cells
from snowline.runtime import materialize, disable_arrow_byte_limit
from snowline.streaming.feed import Feed, StreamJob
from snowline.streaming.log import BatchLog, DailyLog

_DEDUP_KEY = [*READING_KEY, "received_at"]


def _with_decade(df: DataFrame, date_col: str = "time") -> DataFrame:
    """Add a `decade` partition column. With one row per day or month, partitions stay small for any grid size."""
    return df.selectExpr("*", f"{decade(date_col)} AS decade")


def stream_annual_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Incrementally update the five yearly metrics for each point. The state is one row of sums per point and year."""
    job = StreamJob(spark, "live_annual_metrics", output_dir)
    return job.keep_current(
        yearly_metrics(job.open(input_dir, "grid_daily", feed)), ANNUAL_KEY, "year"
    )


def stream_zone_snow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Upsert each zone's daily snow depth. A late reading from a better-ranked cell replaces a fallback value.

    The output table records the source and receipt time of each depth, so no other state is needed.
    """
    job = StreamJob(spark, "live_zone_snow", output_dir)
    cells = ZoneCells(read_ranked_cells(spark, input_dir), ["cell_id", "rank"])
    depths = (
        job.open(input_dir, "grid_daily", feed)
        .selectExpr(
            *_DEDUP_KEY,
            f"{round_half_even(nan_to_null('snow_depth'))} AS snow_depth",
            f"{year_month('time')} AS month",
        )
        .filter("snow_depth IS NOT NULL")
    )

    def select_best(matches: DataFrame) -> DataFrame:
        latest_first = "TIMESTAMP_NTZ '1970-01-01' - received_at"
        return cells.best(
            matches, ["time", "month"], "snow_depth", latest_first, gathered=True
        )

    daily_table = job.table(cells.match(depths), "month")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        daily_table.upsert(
            select_best(cells.match_long_table(batch_df)),
            ["zone_code", "time"],
            resolve=select_best,
        )

    with disable_arrow_byte_limit(spark):
        job.for_each_batch(depths, upsert_batch)
    return daily_table.read().select(
        "zone_code", "time", "snow_depth", "cell_id", "rank"
    )


def stream_snow_cover(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain a daily count of snow-covered points, updating it when readings are revised.

    The dates affected by a batch are recomputed from a log of received readings. Subtracting the old value instead
    would let a single extreme outlier permanently corrupt that day's sum.
    """
    job = StreamJob(spark, "live_snow_cover", output_dir)
    depths = job.open(input_dir, "grid_daily", feed).select(*_DEDUP_KEY, "snow_depth")
    log = DailyLog.like(depths, job.state_path("depths"))
    daily_table = job.table(_with_decade(snow.compute_daily_cover(depths)), "decade")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.write(batch_df, batch_id)
        daily_table.upsert(
            _with_decade(snow.compute_daily_cover(log.read_dates_of(batch_df))),
            ["time"],
        )

    job.for_each_batch(depths, upsert_batch)
    return daily_table.read().drop("decade")


def stream_monthly_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain monthly aggregates of readings received up to a week after month end; later ones go to a side table.

    Lateness is based on each record's `received_at`, so it does not depend on how files are grouped into batches.
    Each monthly row also stores its running sums and the ID of the last batch applied to them.
    """
    job = StreamJob(spark, "closed_months", output_dir)
    stream_df = job.open(input_dir, "grid_daily", feed)
    dedup_log = DailyLog.like(stream_df.select(*_DEDUP_KEY), job.state_path("seen"))
    late_log = BatchLog.like(stream_df, job.outputs.path("late_readings.parquet"))

    def merge_subtotals(subtotals: DataFrame) -> DataFrame:
        sum_exprs = (f"sum({name}) AS {name}" for name in readings.MONTH_SUBTOTALS)
        totals = subtotals.groupBy("month_start").agg(
            *exprs(*sum_exprs, "max(batch) AS batch")
        )
        return _with_decade(
            totals.selectExpr("*", *readings.MONTH_MEANS), "month_start"
        )

    def aggregate_by_month(df: DataFrame, batch_id: int) -> DataFrame:
        return merge_subtotals(
            readings.compute_month_subtotals(df).selectExpr(
                "*", f"{batch_id:d}L AS batch"
            )
        )

    monthly_table = job.table(aggregate_by_month(stream_df, 0), "decade")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_keys = dedup_log.read_dates_of(batch_df).filter(f"batch < {batch_id}")
        combined = batch_df.selectExpr("*", f"{batch_id:d}L AS batch").unionByName(
            seen_keys, allowMissingColumns=True
        )
        new_df = materialize(
            one_per_key(combined, _DEDUP_KEY, ["batch"])
            .filter(f"batch = {batch_id}")
            .drop("batch")
        )
        dedup_log.write(new_df.select(*_DEDUP_KEY), batch_id, gathered=True)
        late_log.write(new_df.filter(readings.IS_LATE), batch_id)
        unapplied = aggregate_by_month(new_df, batch_id).join(
            monthly_table.read(), ["month_start", "batch"], "anti"
        )
        monthly_table.upsert(unapplied, ["month_start"], resolve=merge_subtotals)

    with disable_arrow_byte_limit(spark):
        job.for_each_batch(stream_df, upsert_batch)
    return monthly_table.read().select(
        "month_start",
        "on_time_count",
        "late_count",
        *(f"mean_{name}" for name in VARIABLES),
    )
