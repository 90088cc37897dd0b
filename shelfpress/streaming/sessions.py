"""Sessionization of the capture stream into per-site crawl sessions.

Spark's session windows need a watermark, which would drop late captures. Instead, time is bucketed into slots as
long as the gap. All captures in a slot then belong to one session, so sessions can be derived from one row per
site and slot, regardless of capture volume. A batch recomputes only the sessions that it affects, and reads
captures only from their day partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpress.functions.clock import day_partition_sql, to_microseconds, time_bucket
from shelfpress.operators.lookup import salted_join
from shelfpress.settings import TriggerConfig
from shelfpress.sinks.keyed_table import KeyedTable
from shelfpress.sources.tables import Tables
from shelfpress.streaming.runner import run_stream
from shelfpress.workspace import materialize, resolve_output_folder

_SLOT_KEY = ["site", "slot"]
_FETCHES_SCHEMA = "site string, slot bigint, page_id bigint, url string, failed boolean"
_SLOTS_SCHEMA = "site string, slot bigint, started_at timestamp, ended_at timestamp"
_SESSIONS_SCHEMA = f"{_SLOTS_SCHEMA}, n_fetches bigint, n_urls bigint, n_failed bigint"


def _aggregate_slot_bounds(df: DataFrame) -> DataFrame:
    return df.groupBy(*_SLOT_KEY).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("new").alias("new"),
    )


def _get_updated_session_slots(slots: DataFrame, gap: timedelta) -> DataFrame:
    """Return all slots of the sessions that contain a ``new`` slot, each with its session's ``first_slot``."""
    site_window = Window.partitionBy("site").orderBy("slot")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(site_window)
    )
    with_session_starts = slots.withColumn(
        "opens",
        F.when(
            idle_micros.isNull() | (idle_micros > to_microseconds(gap)), F.col("slot")
        ),
    )
    sessionized = with_session_starts.withColumn(
        "first_slot", F.max("opens").over(site_window)
    )
    return sessionized.withColumn(
        "touched", F.max("new").over(Window.partitionBy("site", "first_slot"))
    ).filter("touched")


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Maintain ``sessions``: each site's captures, split into sessions wherever inactivity exceeds ``gap``.

    A late capture may extend a session or merge two; superseded sessions are deleted.
    """
    folder = resolve_output_folder(spark, output, "stream_crawl_sessions")
    fetches_table = KeyedTable(
        folder / "fetches",
        [*_SLOT_KEY, "page_id"],
        _FETCHES_SCHEMA,
        day_partition_sql(gap),
    )
    slots_table = KeyedTable(
        folder / "slots", _SLOT_KEY, _SLOTS_SCHEMA, partition="pmod(xxhash64(site), 16)"
    )
    sessions_table = KeyedTable(folder / "sessions", _SLOT_KEY, _SESSIONS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        fetches_table.write(batch_id, batch_df.drop("fetched_at"))
        existing_slots = slots_table.read(
            batch_id - 1, batch_df.select("site")
        ).withColumn("new", F.lit(False))
        new_slots = batch_df.select(*_SLOT_KEY, "fetched_at", "fetched_at", F.lit(True))
        affected_slots = materialize(
            _get_updated_session_slots(
                _aggregate_slot_bounds(existing_slots.union(new_slots)), gap
            )
        )
        slots_table.write(
            batch_id,
            affected_slots.filter("new").select(*_SLOT_KEY, "started_at", "ended_at"),
        )

        recomputed_sessions = (
            salted_join(
                fetches_table.read(batch_id, affected_slots.select(*_SLOT_KEY)),
                affected_slots,
                _SLOT_KEY,
                ["page_id"],
                "inner",
            )
            .groupBy("site", F.col("first_slot").alias("slot"))
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.count("*").alias("n_fetches"),
                F.count_distinct("url").alias("n_urls"),
                F.count_if("failed").alias("n_failed"),
            )
        )
        # A session is keyed by its first slot, so any session stored under one of its later slots is deleted.
        changes = affected_slots.select(*_SLOT_KEY).join(
            recomputed_sessions, _SLOT_KEY, "left"
        )
        sessions_table.write(batch_id, changes, deleted=F.isnull("n_fetches"))

    captures = Tables(spark, data_dir).stream("captured_pages", trigger.files_per_batch)
    slot = time_bucket("fetched_at", gap).alias("slot")
    failed = F.isnull("html").alias("failed")
    captures = captures.select("site", slot, "page_id", "url", failed, "fetched_at")
    run_stream(captures, folder, trigger, write_batch)
    return sessions_table.read().drop("slot")
