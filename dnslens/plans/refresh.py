"""Refreshing every dashboard report table from one snapshot at one instant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dnslens.functions.timecols import as_timestamp
from dnslens.operators import counters, recent, reports
from dnslens.operators.events import distinct_events, lookback
from dnslens.plans.summaries import SummarisedArchive, update_summaries
from dnslens.sources import archive
from dnslens.sources.store import fs_path, partition_values
from dnslens.streaming.common import start


def report_tables(ev: DataFrame, as_of) -> dict[str, DataFrame]:
    """Every dashboard report of one event snapshot, keyed by table name."""
    return {
        "overview": reports.overview(ev),
        "protocol_split": reports.protocol_split(ev),
        "record_type_stats": reports.record_type_stats(ev),
        "client_summary": reports.client_summary(ev),
        "domain_summary": reports.domain_summary(ev),
        "ranked_clients": reports.ranked_clients(ev),
        "ranked_domains": reports.ranked_domains(ev),
        "top_clients": reports.top_clients(ev),
        "top_domains": reports.top_domains(ev),
        "period_stats": reports.period_stats(ev, as_of=as_of),
        "period_record_types": reports.period_record_types(ev, 24, as_of),
        "dataset_diagnostics": counters.dataset_diagnostics(ev, as_of),
        "recent_report": recent.recent_report(ev),
    }


# The most recent events that the dashboard can show.
MOST_RECENT_EVENTS = 100

# Key column of the reports that have one; several columns are joined by a slash.
REPORT_KEYS = {
    "protocol_split": "protocol", "record_type_stats": "record_type", "ranked_clients": "ip", "ranked_domains": "domain",
    "top_clients": "ip", "top_domains": "domain", "period_stats": "hours", "period_record_types": "record_type",
    "recent_report": "position", "recent_events": "position", "period_types": ("hours", "record_type"),
}


def choice_tables(ev: DataFrame, as_of) -> dict[str, DataFrame]:
    """The reports behind the dashboard's choices: record types of each period, and recent events up to the largest number."""
    events = distinct_events(lookback(ev, max(reports.DEFAULT_PERIODS), as_of), ["ts", "record_type"]).persist()
    types = [reports.type_mix(lookback(events, hours, as_of)).select(F.lit(hours).alias("hours"), "record_type", "count", "pct")
             for hours in reports.DEFAULT_PERIODS]
    return {"period_types": reduce(DataFrame.unionByName, types), "recent_events": recent.recent_report(ev, MOST_RECENT_EVENTS)}


def write_reports(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, as_of, run: str | None = None) -> DataFrame:
    """Write report tables under ``<out_root>/as_of=<stamp>/<report>``.

    A folder that already exists is never replaced (refreshing the same
    instant twice raises), unless a ``run`` is named: its folder
    ``as_of=<stamp>-<run>`` is its own, and a repeated run writes it again.
    Returns (report, rows, path) of what was written.
    """
    folder = f"{out_root.rstrip('/')}/as_of={as_timestamp(as_of).strftime('%Y%m%dT%H%M%S')}" + (f"-{run}" if run else "")
    written = []
    for name, table in tables.items():
        path = f"{folder}/{name}"
        seen = Observation()
        table.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite" if run else "errorifexists").parquet(path)
        written.append((name, seen.get["rows"], path))
    return spark.createDataFrame(written, "report string, rows long, path string")


def refresh_reports(ev: DataFrame, out_root: str, as_of=None, run: str | None = None) -> DataFrame:
    """Write every report table of some events, see ``write_reports``.

    ``ev`` is read from files, and keeps the list of files it was made with:
    all reports see the same events, each reads only its own columns, and
    nothing is copied.
    """
    as_of = as_timestamp(as_of)
    return write_reports(ev.sparkSession, report_tables(ev.filter(F.col("ts") <= F.lit(as_of)), as_of), out_root, as_of, run)


def refresh_choices(ev: DataFrame, out_root: str, as_of=None, run: str | None = None) -> DataFrame:
    """Write the tables behind the dashboard's choices from some events, see ``write_reports``."""
    as_of = as_timestamp(as_of)
    return write_reports(ev.sparkSession, choice_tables(ev.filter(F.col("ts") <= F.lit(as_of)), as_of), out_root, as_of, run)


def refresh_on_trigger(events: DataFrame, archive_path: str, out_root: str, checkpoint: str,
                       trigger: str = "180 seconds", as_of=None) -> StreamingQuery:
    """Archive streamed events and, on every trigger, refresh all report tables from the archive at ``as_of``
    (default: the trigger's wall-clock instant).

    Daily summaries beside the archive, at ``<archive_path>_summaries``, keep a refresh from reading its older events.
    Whatever else was added to the archive since the last refresh is in the reports too.
    """
    summary_path = f"{archive_path.rstrip('/')}_summaries"

    def refresh(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        archive.write_archive(batch, archive_path, label)
        update_summaries(spark, archive_path, summary_path)
        snapshot = SummarisedArchive(spark, archive_path, summary_path, as_of)
        with snapshot.reports() as tables:
            write_reports(spark, tables, out_root, snapshot.as_of, label)

    return start(events, refresh, checkpoint, trigger)


def _measures(table: DataFrame, report: str) -> DataFrame:
    keys = REPORT_KEYS.get(report, ())
    keys = (keys,) if isinstance(keys, str) else keys
    cells = []
    for field in table.schema.fields:
        if field.name not in keys:
            text = isinstance(field.dataType, T.StringType)
            cells.append(F.struct(
                F.lit(field.name).alias("measure"),
                (F.lit(None) if text else F.col(field.name)).cast("double").alias("number"),
                (F.col(field.name) if text else F.lit(None)).cast("string").alias("text")))
    row_key = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    return table.select(F.lit(report).alias("report"), row_key.alias("row_key"), F.inline(F.array(*cells)))


def latest_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """The tables of the latest refresh, one row per value → report, row_key, measure, number, text.

    Numbers and booleans (1 or 0) stand in ``number``, text in ``text``; reports of a single row have the key ''.
    """
    refreshed = partition_values(spark, out_root, "as_of")
    if not refreshed:
        return spark.createDataFrame([], "report string, row_key string, measure string, number double, text string")
    folder = f"{out_root.rstrip('/')}/as_of={refreshed[-1]}"
    fs, path = fs_path(spark, folder)
    names = sorted(status.getPath().getName() for status in fs.listStatus(path))
    return reduce(DataFrame.unionByName, [_measures(spark.read.parquet(f"{folder}/{n}"), n) for n in names])
