"""meadowlark: curated tables and reports from raw files and message streams, on Spark.

The library turns landed CSV and JSON files, message topics and extract tables into typed,
deduplicated and aggregated tables. Every transform is a ``DataFrame -> DataFrame`` function built
from Spark's own DataFrame, SQL and Structured Streaming APIs, so Catalyst plans the work and the
executors do it.

Sub-packages:

* ``functions``  column expressions: lenient casts, epoch and UTC-date conversions, JSON decoding.
* ``sources``    readers for CSV, Parquet, tables by name or path, folder listings and topics.
* ``operators``  joins, aggregates, dedup, quality rules, merges, sinks and catalog helpers.
* ``streaming``  file and message streams into checkpointed tables.
* ``plans``      the end-to-end jobs: sales reports, employee curation, retail orders, sensor
                 readings, stone inventory merges, extract reconciliation and file landing.
"""

__version__ = "0.1.0"
