"""Incrementally maintain each meter's firmware history as validity periods (SCD Type 2)."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, unix_micros, when

from wattloom.functions.clock import HOUR_MS, floor_time
from wattloom.functions.units import coalesce_zero
from wattloom.operators.readings import select_known_meter_readings
from wattloom.operators.runs import number_runs
from wattloom.operators.series import Series, lead
from wattloom.operators.skew import join_lookup
from wattloom.schemas import METER
from wattloom.session import temporary_setting
from wattloom.sinks.folder import FolderSink
from wattloom.sinks.layered_table import LayeredTable
from wattloom.sources.tables import split_by_seq_range, read_table
from wattloom.workspace import resolve_output_folder, scratch, stored

_FIRMWARE_COLUMNS = ("installed_version", "state")
_SEGMENT_COLUMNS = (METER, "ts", "seq", *_FIRMWARE_COLUMNS, "readings", "last_seq")
# Evaluating one predicate per bucket costs far more per row than reading the row.
_MAX_LOG_PREDICATES = 4
# The JVM does not JIT-compile larger methods, such as the whole-stage codegen for the slice lookup
# of a skewed meter with most of the segments. With this limit Spark compiles such steps separately.
_HUGE_METHOD_LIMIT_CONF = ("spark.sql.codegen.hugeMethodLimit", "8000")


class FirmwareHistory:
    """A table of validity periods, backed by a narrow log of firmware observations.

    A late reading can split a stored period, and the reading count on each side can only be
    recovered from the log. A merge therefore rolls each meter back to its earliest new observation
    and replays the log from there. Only changed periods are written. Meters are hashed into
    `log_buckets` buckets, so a late reading rereads only its own bucket's history.
    The bucket count must not change for an existing folder.
    """

    def __init__(self, spark: SparkSession, folder: str, log_buckets: int = 64):
        self._spark = spark
        self._bucket = pmod(F.hash(METER), lit(log_buckets)).alias("bucket")
        self._log = FolderSink(f"{folder}/firmware_sightings")
        self._periods = LayeredTable(
            spark,
            f"{folder}/firmware_periods",
            f"{METER} STRING, period_no BIGINT, installed_version DOUBLE, state STRING, "
            "valid_from TIMESTAMP, valid_to TIMESTAMP, readings BIGINT, last_seq BIGINT",
            keys=[METER, "period_no"],
        )

    def merge(self, readings: DataFrame, load_name: str) -> None:
        """Merge the next `seq` range. Rerunning a load under the same name is idempotent.

        A new observation never reduces a meter's period count, so no deletes are needed. It also
        never precedes its meter's replay start, so only previously logged rows are searched.
        """
        observations = select_known_meter_readings(
            readings.where(col("update_info").isNotNull()),
            *[f"update_info.{name}" for name in _FIRMWARE_COLUMNS],
            self._bucket,
        )
        previous_loads = self.loads()
        # File listing is eager, so this read excludes the files appended below.
        previous_log = self._log.read(self._spark) if previous_loads else None
        self._log.append(observations.sortWithinPartitions("bucket", "ts"), load_name)
        new_observations = (
            self._log.read_load(self._spark, load_name)
            .drop("bucket")
            .dropna(subset="ts")
        )
        with scratch(), temporary_setting(self._spark, *_HUGE_METHOD_LIMIT_CONF):
            if not previous_loads:
                self._periods.upsert(
                    _merge_segments_into_periods(_build_segments(new_observations))
                )
                return
            replay_starts = stored(
                new_observations.groupBy(METER).agg(F.min("ts").alias("since")),
                "rewinds",
            )
            periods = stored(
                self._periods.read(only=replay_starts.select(METER)), "periods"
            )
            retained_segments, replayed = self._replay(
                periods, replay_starts, previous_log
            )
            if load_name not in previous_loads:
                replayed = replayed.unionByName(new_observations)
            revised_periods = _merge_segments_into_periods(
                retained_segments.union(_build_segments(replayed))
            ).select(periods.columns)
            self._periods.upsert(revised_periods.subtract(periods))

    def loads(self) -> set[str]:
        return self._log.loads(self._spark)

    def read(self) -> DataFrame:
        return self._periods.read().drop("last_seq")

    def _sightings_since(
        self, replay_starts: DataFrame, log: DataFrame | None = None
    ) -> DataFrame:
        """Read the log from each bucket's earliest replay start, using predicate pushdown."""
        log = self._log.read(self._spark) if log is None else log
        bucket_starts = (
            replay_starts.groupBy(self._bucket)
            .agg(unix_micros(F.min("since")))
            .collect()
        )
        return log.where(_build_bucket_start_predicate(dict(bucket_starts)))

    def _replay(
        self, periods: DataFrame, replay_starts: DataFrame, log: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rolled-back periods as segments, and the observations to replay."""
        since = col("since")
        recent_observations = stored(
            self._sightings_since(replay_starts, log).drop("bucket"), "recent_sightings"
        )
        high_water_marks = periods.groupBy(METER).agg(
            F.max("last_seq").alias("merged_seq")
        )
        replay_starts = stored(
            replay_starts.join(high_water_marks, METER, "left"), "merged_rewinds"
        )
        replayed = join_lookup(recent_observations, replay_starts, [METER]).where(
            col("ts") >= since
        )
        replayed = stored(replayed.drop("since"), "replayed_sightings")
        retained_periods = stored(
            _roll_back_periods(periods.join(replay_starts, METER, "left"), replayed),
            "kept_periods",
        )
        segments = retained_periods.withColumnsRenamed(
            {"valid_from": "ts", "period_no": "seq"}
        )
        return segments.select(*_SEGMENT_COLUMNS), replayed.drop("merged_seq")


def firmware_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Build the firmware history from incremental loads, revising it for late readings."""
    history = FirmwareHistory(
        spark, resolve_output_folder(spark, "firmware_history_merge", output_dir)
    )
    readings = read_table(spark, data_dir, "meter_readings")
    for load_name, batch in split_by_seq_range(readings, loads, history.loads()):
        history.merge(batch, load_name)
    return history.read()


def _build_bucket_start_predicate(bucket_starts: dict[int, int]) -> str:
    """Build a SQL predicate covering all observations from each bucket's start (in microseconds).

    Buckets are split into groups at the largest gaps between their starts. Each group is read from
    its earliest start, so the predicate may also match older rows.
    """
    if not bucket_starts:
        return "false"
    start_times, buckets = zip(
        *sorted((start, bucket) for bucket, start in bucket_starts.items()), strict=True
    )
    splits_by_gap = sorted(
        range(1, len(start_times)), key=lambda i: start_times[i - 1] - start_times[i]
    )
    boundaries = [
        0,
        *sorted(splits_by_gap[: _MAX_LOG_PREDICATES - 1]),
        len(start_times),
    ]
    return " OR ".join(
        f"bucket IN ({', '.join(map(str, buckets[first:end]))}) "
        f"AND ts >= timestamp_micros({start_times[first]})"
        for first, end in pairwise(boundaries)
    )


def _roll_back_periods(periods: DataFrame, replayed: DataFrame) -> DataFrame:
    """Restore each meter's periods to their state before `since`, keeping all if it is null.

    Periods starting at or after `since` are dropped. Replayed observations that were already merged
    but belong to no dropped period are subtracted from the last retained period's reading count.
    """
    is_dropped = coalesce(col("valid_from") >= col("since"), lit(False))
    dropped_adjustments = periods.where(is_dropped).select(
        METER, (-col("readings")).alias("leaving")
    )
    rollback_counts = (
        replayed.where(col("seq") <= col("merged_seq"))
        .select(METER, lit(1).alias("leaving"))
        .union(dropped_adjustments)
        .groupBy(METER)
        .agg(F.sum("leaving").alias("leaving"))
    )
    is_last = col("valid_to").isNull() | (col("valid_to") >= col("since"))
    remaining_count = col("readings") - coalesce_zero(when(is_last, col("leaving")))
    return (
        periods.where(~is_dropped)
        .join(rollback_counts, METER, "left")
        .withColumn("readings", remaining_count)
    )


def _build_segments(observations: DataFrame) -> DataFrame:
    """Build one segment per meter and hour with constant firmware, otherwise one per observation.

    No period can end between the observations of a constant hour, so they do not need sorting.
    """
    observations = observations.withColumn("hour", floor_time("ts", HOUR_MS))
    hourly_stats = observations.groupBy(METER, "hour", *_FIRMWARE_COLUMNS).agg(
        F.min("ts").alias("ts"), F.max("seq").alias("seq"), count("*").alias("readings")
    )
    is_constant = count("*").over(Window.partitionBy(METER, "hour")) == 1
    hourly_stats = stored(
        hourly_stats.withColumn("steady", is_constant), "firmware_hours"
    )
    # Materialize these few rows separately so that Spark plans the join using their actual size.
    changed_hours = stored(
        hourly_stats.where(~col("steady")).select(METER, "hour"), "changing_hours"
    )
    unaggregated = stored(
        observations.join(changed_hours, [METER, "hour"], "left_semi"),
        "single_sightings",
    )
    return (
        hourly_stats.where("steady")
        .drop("steady")
        .unionByName(unaggregated.withColumn("readings", lit(1)))
        .withColumn("last_seq", col("seq"))
        .select(*_SEGMENT_COLUMNS)
    )


def _merge_segments_into_periods(segments: DataFrame) -> DataFrame:
    """Merge adjacent segments with the same firmware into validity periods.

    A segment is a single observation, an hour with constant firmware or a retained period.
    """
    series = Series.of(segments, [METER], ["ts", "seq"])
    has_ended = count("next_ts") == count("*")
    return (
        number_runs(series, *_FIRMWARE_COLUMNS, next_ts=lead("ts"))
        .rows.groupBy(METER, col("run").alias("period_no"), *_FIRMWARE_COLUMNS)
        .agg(
            F.min("ts").alias("valid_from"),
            when(has_ended, F.max("next_ts")).alias("valid_to"),
            F.sum("readings").alias("readings"),
            F.max("last_seq").alias("last_seq"),
        )
    )
