"""Daily summaries of the event archive, and the dashboard reports made from them.

A summary has one row per UTC day, dimension and key. When the archive grows, only the days of its new
folders are summarised again, from all their events; so repeated writes and late events need no care. Reports over all time add up
summaries; only the last day and the short periods before the report instant are read as events.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from dnslens.functions.timecols import as_timestamp, pct, safe_ratio, utc_day
from dnslens.operators import counters, recent, reports
from dnslens.operators.reports import DIMENSIONS
from dnslens.session import hold
from dnslens.sources import archive
from dnslens.sources.store import batch_label, read_store, write_batch

SUMMARIES = "dimension string, key string, count long, first_seen timestamp, last_seen timestamp, day date, batch string"
RECENT = timedelta(days=7)


def summarise(ev: DataFrame) -> DataFrame:
    """Events per day, dimension and key, with their first and last time."""
    keys = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(column).alias("key")) for d, (column, _) in DIMENSIONS.items()])
    return (ev.select("ts", utc_day(F.col("ts")).alias("day"), F.explode(keys).alias("k")).groupBy("day", "k.dimension", "k.key")
            .agg(F.count(F.lit(1)).alias("count"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def update_summaries(spark: SparkSession, archive_path: str, path: str) -> list[date]:
    """Summarise the days of all archive folders that are new since the last call; returns these days.

    A run that fails midway is made good by the next one.
    """
    covered = read_store(spark, f"{path}/covered", "folder string, batch string").select("folder")
    new = sorted(archive.archive_folders(spark, archive_path) - {r["folder"] for r in covered.collect()})
    if not new:
        return []
    stored = read_store(spark, archive_path, archive.ARCHIVE_SCHEMA)
    days = sorted(r["day"] for r in stored.filter(archive.folder().isin(new)).select(utc_day(F.col("ts")).alias("day")).distinct().collect())
    if days:
        write_batch(summarise(archive.read_days(spark, archive_path, days)), f"{path}/days", ["day"], "all", "parquet")
    done = spark.createDataFrame([(folder,) for folder in new], "folder string")
    write_batch(done, f"{path}/covered", [], batch_label(done), "parquet")
    return days


class SummarisedArchive:
    """An archive with up-to-date summaries, as it was at one instant."""

    def __init__(self, spark: SparkSession, archive_path: str, path: str, as_of=None):
        self.spark, self.archive_path, self.as_of = spark, archive_path, as_timestamp(as_of)
        last_day = self.as_of.date()
        before = read_store(spark, f"{path}/days", SUMMARIES).filter(F.col("day") < F.lit(last_day)).drop("batch")
        today = archive.read_days(spark, archive_path, [last_day]).filter(F.col("ts") <= F.lit(self.as_of))
        self.days = before.unionByName(summarise(today))
        # Every event counts once in each dimension, so the few rows of one tell the size and span of a day.
        self.spans = self.days.filter(F.col("dimension") == "protocol").groupBy("day").agg(
            F.sum("count").alias("n"), F.min("first_seen").alias("lo"), F.max("last_seen").alias("hi"))

    def events_since(self, start: datetime) -> DataFrame:
        """Archived events from start up to the instant."""
        hours = (self.as_of - start) / timedelta(hours=1)
        return archive.read_archive(self.spark, self.archive_path, hours, self.as_of).drop("month")

    def newest_events(self, limit: int) -> DataFrame:
        """Events that hold the ``limit`` newest: those since the latest day that leaves enough."""
        per_day = self.spans.select("day", "n").orderBy(F.desc("day")).limit(max(limit, 1)).collect()
        found, start = 0, self.as_of
        for row in per_day:
            if found >= limit:
                break
            found, start = found + row["n"], datetime(row["day"].year, row["day"].month, row["day"].day, tzinfo=self.as_of.tzinfo)
        return self.events_since(start)

    @contextmanager
    def reports(self) -> Iterator[dict[str, DataFrame]]:
        """The tables of ``refresh.report_tables``, with the same rows; the totals and days they share are held while in use."""
        totals = hold(self.days.groupBy("dimension", "key").agg(F.sum("count").alias("count"), F.max("last_seen").alias("last")))
        sums = hold(self._sums(totals))
        hold(self.spans)
        try:
            yield self._report_tables(totals, sums)
        finally:
            for held in (self.spans, sums, totals):
                held.unpersist()

    @staticmethod
    def _sums(totals: DataFrame) -> DataFrame:
        """One row: clients, domains, and the events in total and over TCP."""
        dimension, count = F.col("dimension"), F.col("count")

        def members(name: str):
            return F.count_if((dimension == name) & F.col("key").isNotNull())

        def events(where=F.lit(True)):
            return F.coalesce(F.sum(F.when((dimension == "protocol") & where, count)), F.lit(0)).cast("long")

        return totals.agg(members("client").alias("clients"), members("domain").alias("domains"), events().alias("total"),
                          events(F.col("key") == "TCP").alias("tcp"))

    def _report_tables(self, totals: DataFrame, sums: DataFrame) -> dict[str, DataFrame]:
        dimension, count, total = F.col("dimension"), F.col("count"), F.col("total")

        def counts(name: str) -> DataFrame:
            return totals.filter(dimension == name).select(F.col("key").alias(DIMENSIONS[name][1]), "count")

        split = sums.filter(total > 0).selectExpr("total", "stack(2, 'TCP', tcp, 'UDP', total - tcp) AS (protocol, count)")
        week = self.events_since(self.as_of - RECENT)
        latest = totals.filter(F.col("key").isNotNull()).select(dimension.alias("kind"), "key", "last").unionByName(
            week.select(F.lit("event").alias("kind"), F.col("packet_id").cast("string").alias("key"), F.col("ts").alias("last")))
        generation = counters.spans_generation(self.spans)
        return {
            "overview": sums.select(F.col("clients").alias("unique_clients"), F.col("domains").alias("unique_domains"),
                                    total.alias("total_queries"), pct(F.col("tcp"), total).alias("tcp_pct")),
            "protocol_split": split.select("protocol", "count", pct(count, total).alias("pct")),
            "record_type_stats": counts("type").orderBy(F.desc("count"), F.asc("record_type")),
            "client_summary": sums.select("clients", total.alias("total_queries"),
                                          safe_ratio(total, F.col("clients")).alias("mean_per_client")),
            "domain_summary": sums.select("domains", total.alias("total_queries"),
                                          safe_ratio(total, F.col("domains")).alias("mean_per_domain")),
            "ranked_clients": reports.ranked(counts("client"), "ip"),
            "ranked_domains": reports.ranked(counts("domain"), "domain"),
            "top_clients": reports.top_by(counts("client"), "ip", 10),
            "top_domains": reports.top_by(counts("domain"), "domain", 10),
            "period_stats": reports.period_stats(week, as_of=self.as_of),
            "period_record_types": reports.period_record_types(week, 24, self.as_of),
            "dataset_diagnostics": counters.profile_of_members(latest, generation, self.as_of, recent=RECENT),
            "recent_report": recent.recent_report(self.newest_events(50)),
        }
