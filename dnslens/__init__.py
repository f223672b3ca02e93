"""dnslens: DNS traffic analytics on Apache Spark.

Captured frames are decoded into packets, admitted packets become typed DNS
events, events are kept in a month-partitioned archive and a day-partitioned
JSON event log, and reports (busiest clients and domains, record type and
protocol mix, exact unique counts, period summaries, recent activity, live
counters) are computed from them, in batch and with Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame so operators
compose with ``DataFrame.transform`` and run unchanged on any cluster size.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Serialize dnslens functions by value, so Python workers can run the
    executor-side helpers (frame decoding, capture splitting, keyed state)
    even where the package is not installed."""
    import sys
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
