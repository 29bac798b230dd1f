"""Subway station disruptions and their knock-on effect on road services."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.functions.clock import (
    MINUTES_PER_HOUR,
    MINUTES_PER_WEEK,
    time_bucket_index,
)
from layover.functions.measures import sum_or_zero, sum_columns
from layover.functions.text import optimizer_barrier
from layover.operators.cleaning import has_place, with_minute
from layover.operators.running import with_running_totals
from layover.storage.scratch import store

# Block size for per-station running totals. Each block covers at most 40,320 minutes.
BLOCK_MINUTES = 4 * MINUTES_PER_WEEK
# Clock hours within 60 minutes of a report, as offsets from the report's own hour.
NEARBY_HOURS = {"previous": -1, "current": 0, "next": 1}


def disrupted_time_by_station(subway: DataFrame) -> DataFrame:
    """Compute reported minutes, disrupted minutes and peak concurrent delays per station.

    Uses a sweep line: the running total of starts minus ends is the number of active delays. A
    station is disrupted from the minute that total rises above 0 until it returns to 0. Each
    delay produces only two events, regardless of its duration.
    """
    minute = F.col("minute")
    net_change = F.col("rise")
    active_delays = F.col("under_way")
    start_event = F.expr("struct(minute, 1 AS rise, 1 AS begun, delay)")
    end_event = F.expr(
        "struct(minute + delay AS minute, -1 AS rise, 0 AS begun, 0 AS delay)"
    )
    changes = store(
        with_minute(subway.filter(has_place()).filter("delay > 0"))
        .select("place", F.inline(F.array(start_event, end_event)))
        .groupBy("place", "minute")
        .agg(*sum_columns("rise", "begun", "delay")),
        "station-changes",
    )
    timeline = with_running_totals(
        changes,
        keys=["place"],
        order=minute,
        block=time_bucket_index(minute, BLOCK_MINUTES),
        totals={"under_way": "rise"},
    )
    signed_boundary = F.when(active_delays == 0, minute).when(
        active_delays == net_change, -minute
    )
    return timeline.groupBy(F.col("place").alias("Station")).agg(
        F.sum("begun").alias("incidents"),
        F.sum("delay").alias("reported_minutes"),
        F.sum(signed_boundary).alias("disrupted_minutes"),
        F.max(active_delays).alias("peak_concurrent"),
    )


def count_knock_on_delays(
    subway: DataFrame, road: DataFrame, min_delay: int = 10
) -> DataFrame:
    """Count stoppages per station, and stoppage/road report pairs there within an hour.

    A stoppage is a minute in which a delay of at least ``min_delay`` started. Each clock hour's
    stoppages are encoded as a 60-bit mask, so a road report joins to a single row and uses a bit
    count to find the stoppages within an hour of it. The pairs are never materialized.
    """
    stoppages = store(
        _build_stoppage_bitmasks(subway.filter(F.col("delay") >= min_delay)),
        "stoppages",
    )
    stoppages_before = _sliding_hour_bitmask("previous", "current")
    stoppages_after = _sliding_hour_bitmask("current", "next")
    pair_counts = (
        _with_hour_and_minute_bit(road)
        .withColumn("elapsed", F.col("bit") * 2 - 1)
        .join(stoppages, ["place", "hour"])
        .select(
            "place",
            stoppages_before.alias("road_after"),
            stoppages_after.alias("road_before"),
            (stoppages_before * F.col("delay")).alias("minutes_after"),
        )
    )
    stoppage_counts = stoppages.select(
        "place", F.bit_count("current").alias("stoppages")
    )
    combined = stoppage_counts.unionByName(pair_counts, allowMissingColumns=True)
    return combined.groupBy(F.col("place").alias("Station")).agg(
        *(sum_or_zero(measure).alias(measure) for measure in combined.columns[1:])
    )


def station_disrupted_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disrupted minutes (overlaps counted once) and peak concurrent delays per station."""
    return disrupted_time_by_station(datasets.read_subway_rows(spark, data_dir))


def subway_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare road incidents at each station in the hour before and after long subway delays."""
    return count_knock_on_delays(
        datasets.read_subway_rows(spark, data_dir),
        datasets.read_road_rows(spark, data_dir),
    )


def _with_hour_and_minute_bit(reports: DataFrame) -> DataFrame:
    """Return reports that have a place, with their clock ``hour`` and a one-hot minute ``bit``."""
    report = optimizer_barrier(F.struct("place", "delay", "minute")).alias("report")
    timed_reports = with_minute(reports.filter(has_place())).select(report)
    return timed_reports.select(
        "report.place",
        "report.delay",
        time_bucket_index(F.col("report.minute"), MINUTES_PER_HOUR).alias("hour"),
        F.expr(f"shiftleft(1L, int(pmod(report.minute, {MINUTES_PER_HOUR}))) AS bit"),
    )


def _build_stoppage_bitmasks(long_delays: DataFrame) -> DataFrame:
    """Build one bitmask per ``NEARBY_HOURS`` offset for each place and hour near a stoppage."""
    hour_offset = F.col("distance")
    return (
        _with_hour_and_minute_bit(long_delays)
        .withColumn("distance", F.explode(F.lit(list(NEARBY_HOURS.values()))))
        .groupBy("place", (F.col("hour") - hour_offset).alias("hour"))
        .agg(
            *(
                F.bit_or(
                    F.when(hour_offset == offset, F.col("bit")).otherwise(0)
                ).alias(name)
                for name, offset in NEARBY_HOURS.items()
            )
        )
    )


def _sliding_hour_bitmask(first_hour: str, second_hour: str) -> Column:
    """Count stoppages from the report's minute in one hour (exclusive) to the next (inclusive)."""
    count = F.expr(
        f"bit_count({first_hour} & ~elapsed) + bit_count({second_hour} & elapsed)"
    )
    return count.cast("bigint")
