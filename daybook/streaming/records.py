"""Streaming jobs that enrich staged records and maintain running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import clock, zones
from daybook.functions.fiscal import FISCAL
from daybook.functions.numbers import MONEY_TYPE
from daybook.jobs.loads import upsert
from daybook.operators.calendars import RUN_YEAR
from daybook.operators.holidays import with_day_flags
from daybook.operators.local_time import is_convertible, to_local_time
from daybook.operators.registry import with_system_type
from daybook.operators.totals import sum_totals, aggregate_totals
from daybook.session import checkpoint
from daybook.sources.landing import read_stream, read_table
from daybook.sources.spec import Field, TableSpec
from daybook.sources.tables import HOLIDAY, SOURCE_SYSTEM, STAGE_RECORD
from daybook.sources.warehouse import Warehouse
from daybook.streaming.sinks import (
    deduplicate_across_batches,
    merge_into_summary,
    for_each_batch,
    run_available_now,
)

_TOTAL_FIELDS = Field("row_count", "bigint"), Field("total_amount", MONEY_TYPE)

COUNTED_POSTING = TableSpec(
    "fiscal_totals_counted",
    tuple(
        STAGE_RECORD[name]
        for name in (*STAGE_RECORD.key, "source_system_id", "posting_date", "amount")
    ),
    key=STAGE_RECORD.key,
)

FISCAL_TOTALS = TableSpec(
    "fiscal_totals",
    (
        Field("system_type", "string"),
        Field("fiscal_year", "int"),
        Field("fiscal_month", "int"),
        *_TOTAL_FIELDS,
    ),
    key=("system_type", "fiscal_year", "fiscal_month"),
)

HOUR_COUNTS = TableSpec(
    "local_hour_counts",
    (
        Field("timezone_name", "string"),
        Field("utc_hour", "timestamp_ntz"),
        Field("local_hour", "timestamp_ntz"),
        Field("current_offset", "smallint"),
        *_TOTAL_FIELDS,
    ),
    key=("utc_hour", "timezone_name"),
)

# One year of hourly rows for the four time zones.
HOUR_COUNTS_PER_FILE = 4 * 24 * 366


def stream_record_enrich(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    run_year: int = RUN_YEAR,
) -> DataFrame:
    """Enrich incoming records with their local open time, fiscal period and business-day flag.

    All rows, including duplicates, are appended to the ``stamped_record`` directory. The period and
    flag are based on the local date. All derived columns are null if the time zone name does not
    exactly match a known zone, or if ``opened_utc`` is outside the supported years, which run
    through ``run_year + 1``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    name = "stamped_record"
    local_datetime = to_local_time(
        F.col("opened_utc"), F.col("timezone_name"), run_year
    )
    local_date = F.to_date("local_datetime")
    records = read_stream(spark, source_dir, STAGE_RECORD, files_per_batch).select(
        "record_id", "loaded_at", local_datetime.alias("local_datetime")
    )
    enriched_df = with_day_flags(
        records, local_date, read_table(spark, source_dir, HOLIDAY)
    ).select(
        *records.columns,
        FISCAL.year(local_date),
        FISCAL.quarter(local_date),
        "is_business_day",
    )
    # Spark's file sink is already exactly-once, so a plain append needs no extra handling.
    writer = enriched_df.writeStream.format("parquet").option(
        "path", warehouse.path(name)
    )
    run_available_now(writer, warehouse, name)
    return spark.read.schema(enriched_df.schema).parquet(warehouse.path(name))


def stream_fiscal_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain totals per system type and fiscal month, deduplicating redelivered rows.

    Every version of a record is counted; rows without a posting date are excluded. A row keeps the
    type that its system had when the row was counted, or 'Unknown' if there was none.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(FISCAL_TOTALS)
    systems = read_table(spark, source_dir, SOURCE_SYSTEM)

    def combine_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*FISCAL_TOTALS.key).agg(*sum_totals())

    def update_totals(batch_df: DataFrame, label: str) -> None:
        new_postings = deduplicate_across_batches(
            warehouse.table(COUNTED_POSTING), batch_df, "loaded_at", label
        )
        enriched_df = with_system_type(new_postings.drop(*COUNTED_POSTING.key), systems)
        period = FISCAL.year("posting_date"), FISCAL.month("posting_date")
        merge_into_summary(
            table,
            aggregate_totals(enriched_df, "system_type", *period),
            combine_totals,
            label,
        )

    records = read_stream(spark, source_dir, STAGE_RECORD, files_per_batch)
    postings = records.filter(F.isnotnull("posting_date")).select(
        *COUNTED_POSTING.columns
    )
    for_each_batch(postings, warehouse, FISCAL_TOTALS.name, update_totals)
    return table.create_if_missing().read()


def stream_local_hour_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    run_year: int = RUN_YEAR,
    rows_per_file: int = HOUR_COUNTS_PER_FILE,
) -> DataFrame:
    """Maintain counts of records opened per time zone and hour.

    Hours are keyed by UTC and labelled with local time, so the hour repeated when DST ends gets two
    rows. Every record with a known zone and an ``opened_utc`` in the supported years is counted,
    including duplicates. The counts are kept in streaming state, which needs no watermark because
    it is bounded by four zones times the hours in those years. The supported years run through
    ``run_year + 1``, and a later run may increase ``run_year``. Each file holds at most
    ``rows_per_file`` counts for a range of hours, and is rewritten only if one of them changes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(HOUR_COUNTS)
    opened_utc = F.col("opened_utc")
    zone_name = F.col("timezone_name")
    utc_hour = F.col("utc_hour")
    records = read_stream(spark, source_dir, STAGE_RECORD, files_per_batch)
    epoch_hour = clock.to_epoch_units(opened_utc, clock.HOUR).alias("hour")
    counts = (
        aggregate_totals(
            records.filter(is_convertible(opened_utc, zone_name, run_year)),
            zone_name,
            epoch_hour,
        )
        .withColumn("utc_hour", clock.from_epoch_units(F.col("hour"), clock.HOUR))
        .withColumn(
            "current_offset",
            zones.current_offset(utc_hour, zones.daylight_offset(zone_name)),
        )
        .withColumn("local_hour", clock.add_hours(utc_hour, F.col("current_offset")))
    )

    def upsert_counts(batch_df: DataFrame, _epoch_id: int) -> None:
        # The union moves the rows to the caller's session. The streaming session has adaptive query
        # execution disabled, and would write one small file per shuffle partition.
        updates = HOUR_COUNTS.empty(spark).union(
            checkpoint(HOUR_COUNTS.project(batch_df))
        )
        # Counts only increase, so replaying a micro-batch is idempotent.
        upsert(table, updates, ["row_count"], rows_per_file=rows_per_file)

    writer = counts.writeStream.foreachBatch(upsert_counts).outputMode("update")
    run_available_now(writer, warehouse, HOUR_COUNTS.name)
    return table.create_if_missing().read()
