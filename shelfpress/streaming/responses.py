"""Streaming jobs that maintain tables from search, detail and translation responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.functions.clock import day_partition_sql, to_microseconds, time_bucket
from shelfpress.operators.captures import get_latest_captures
from shelfpress.operators.hits import hit_values, unpack_hits
from shelfpress.operators.translations import (
    latest_translation,
    parse_translation_responses,
)
from shelfpress.schemas import (
    ARTICLE_KEY,
    CATEGORY_KEY,
    INPUT_TABLE_SCHEMAS,
    ITEM_KEY,
    TRANSLATION_KEY,
)
from shelfpress.settings import MarkupConfig, TriggerConfig
from shelfpress.sinks.keyed_table import GroupedTable, KeyedTable
from shelfpress.sources.tables import Tables
from shelfpress.streaming.runner import deduplicate_stream, maintain_table, run_stream
from shelfpress.workspace import materialize, resolve_output_folder

_LISTING_RESPONSES_SCHEMA = (
    "site string, category string, response_id bigint, fetched_at timestamp"
)
_HITS_SCHEMA = (
    "site string, category string, item_pos bigint, response_id bigint, "
    "article string, title string, subtitle string, colours string"
)
_ARTICLE_SLOT_KEY = [*ARTICLE_KEY, "slot"]
_TICKS_PER_SLOT = 4096
_EVENTS_SCHEMA = (
    "site string, article string, slot bigint, fetched_at timestamp, "
    "response_id bigint, item_pos bigint, category string, detail_id bigint"
)
_MATCHES_SCHEMA = (
    "response_id bigint, item_pos bigint, site string, category string, article string, "
    "detail_id bigint, wait_ms bigint"
)


def stream_category_hits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``hits``, replacing all of a category's rows whenever a newer parseable response arrives.

    ``shown`` tracks each category's current response, even one with no hits, so a stale response that arrives
    late is ignored. Malformed responses go to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output, "stream_category_hits")
    hits_table = GroupedTable(folder / "hits", CATEGORY_KEY, _HITS_SCHEMA)
    versions_table = KeyedTable(
        folder / "shown", CATEGORY_KEY, _LISTING_RESPONSES_SCHEMA
    )
    quarantine_table = KeyedTable(
        folder / "quarantine", ["response_id"], INPUT_TABLE_SCHEMAS["search_responses"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses = batch_df.distinct().withColumn(
            "hits", J.evaluate_once(hit_values(F.col("body")))
        )
        is_malformed = F.isnull("hits")
        responses = materialize(
            responses.withColumn("body", F.when(is_malformed, F.col("body")))
        )
        quarantine_table.write(batch_id, responses.filter(is_malformed).drop("hits"))

        version = F.struct("fetched_at", "response_id")
        valid_responses = responses.filter(~is_malformed)
        latest_responses = get_latest_captures(
            valid_responses,
            CATEGORY_KEY,
            "response_id",
            ["response_id", "fetched_at", "hits"],
        )
        previous_versions = versions_table.read(
            batch_id - 1, valid_responses.select(*CATEGORY_KEY)
        ).select(*CATEGORY_KEY, version.alias("shown"))
        joined = latest_responses.join(previous_versions, CATEGORY_KEY, "left")
        updates = materialize(
            joined.filter(F.isnull("shown") | (version > F.col("shown"))).drop("shown")
        )
        hits = unpack_hits(updates, F.col("hits"), [*CATEGORY_KEY, "response_id"])
        hits_table.replace(batch_id, hits.drop("members"), groups=updates)
        versions_table.write(batch_id, updates.drop("hits"))

    run_stream(
        Tables(spark, data_dir).stream("search_responses", trigger.files_per_batch),
        folder,
        trigger,
        write_batch,
    )
    return hits_table.read()


def stream_translation_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Maintain ``translations``: each text's latest translation, with counts of total and blocked attempts."""
    captures = Tables(spark, data_dir).stream(
        "translation_pages", trigger.files_per_batch, on_all_cores=True
    )
    responses = deduplicate_stream(
        parse_translation_responses(captures, markup), "translation_id"
    )
    translations = responses.groupBy(*TRANSLATION_KEY).agg(
        latest_translation()["translated_text"].alias("translated_text"),
        F.count("*").alias("n_attempts"),
        F.count_if("blocked").alias("n_blocked"),
    )
    folder = resolve_output_folder(spark, output, "stream_translation_table")
    return maintain_table(
        translations, folder, trigger, "translations", TRANSLATION_KEY
    )


def _match_hits_to_details(events: DataFrame, max_wait: timedelta) -> DataFrame:
    """Match each hit to the earliest detail at or after it in the same article and slot (a forward as-of join).

    Avoids a cross join and splits hot keys into ticks. A hit looks in its own tick first, then in the later ticks.
    """
    tick_key = [*_ARTICLE_SLOT_KEY, "tick"]
    events = events.withColumn(
        "tick",
        F.floor(
            F.unix_micros("fetched_at") / (to_microseconds(max_wait) / _TICKS_PER_SLOT)
        ),
    )
    first_detail = F.min(
        F.when(F.isnotnull("detail_id"), F.struct("fetched_at", "detail_id"))
    )
    later_ticks_window = (
        Window.partitionBy(*_ARTICLE_SLOT_KEY)
        .orderBy(F.desc("tick"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ticks = (
        events.groupBy(*tick_key)
        .agg(first_detail.alias("later"))
        .withColumn("later", F.min("later").over(later_ticks_window))
    )
    events = events.withColumn(
        "soon",
        first_detail.over(Window.partitionBy(*tick_key).orderBy(F.desc("fetched_at"))),
    )
    hits = (
        events.filter(F.isnotnull("response_id"))
        .join(ticks, tick_key)
        .withColumn("answer", F.coalesce("soon", "later"))
    )
    wait_micros = F.unix_micros("answer.fetched_at") - F.unix_micros("fetched_at")
    within_max_wait = wait_micros <= to_microseconds(max_wait)
    return hits.select(
        *("response_id", "item_pos", "site", "category", "article"),
        F.when(within_max_wait, F.col("answer.detail_id")).alias("detail_id"),
        F.when(within_max_wait, F.floor(wait_micros / 1000)).alias("wait_ms"),
    )


def stream_hit_detail_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    max_wait: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Maintain ``matches``: each search hit with the first detail response within ``max_wait``, if any.

    Hits and details are keyed by article and time slot, and each detail is also replicated to the previous slot.
    Each key then holds every candidate match for its hits, a hot article is spread across slots, and a batch
    reads only the day partitions and recomputes only the keys that it affects. A late-arriving detail therefore
    corrects a hit previously reported as unmatched.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "stream_hit_detail_match")
    day_partition = day_partition_sql(max_wait)
    events_table = KeyedTable(
        folder / "events",
        [*_ARTICLE_SLOT_KEY, "response_id", "item_pos", "detail_id"],
        _EVENTS_SCHEMA,
        day_partition,
    )
    matches_table = KeyedTable(
        folder / "matches", ["response_id", "item_pos"], _MATCHES_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate an article's details that share a timestamp: only the lowest ID can ever match.
        grouped = batch_df.groupBy(*batch_df.drop("detail_id").columns)
        new_events = materialize(grouped.agg(F.min("detail_id").alias("detail_id")))
        events_table.write(batch_id, new_events)
        affected_keys = new_events.select(*_ARTICLE_SLOT_KEY)
        existing_events = events_table.read(batch_id - 1, affected_keys).join(
            affected_keys.distinct(), _ARTICLE_SLOT_KEY, "left_semi"
        )
        affected_events = (
            new_events.unionByName(existing_events).distinct()
            if batch_id
            else new_events
        )
        matches_table.write(batch_id, _match_hits_to_details(affected_events, max_wait))

    slot = time_bucket("fetched_at", max_wait)
    searches = tables.stream(
        "search_responses", trigger.files_per_batch, on_all_cores=True
    )
    hits = unpack_hits(
        searches,
        hit_values(F.col("body")),
        [*CATEGORY_KEY, "response_id", "fetched_at"],
    )
    hits = hits.select(
        *ITEM_KEY, "article", "response_id", "fetched_at", slot.alias("slot")
    ).dropna(subset="article")
    details = tables.stream("detail_responses", trigger.files_per_batch).filter(
        F.isnotnull("body")
    )
    details = details.select(
        *ARTICLE_KEY,
        "detail_id",
        "fetched_at",
        F.explode(F.array(slot - 1, slot)).alias("slot"),
    )
    run_stream(
        hits.unionByName(details, allowMissingColumns=True),
        folder,
        trigger,
        write_batch,
    )
    return matches_table.read()
