"""Retail pipeline: bronze streams, silver stream-static join with a quality rule, gold tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meadowlark.operators.sinks import csv_write
from meadowlark.sources.tables import read_input
from meadowlark.streaming import stream_csv_files, stream_to_table
from meadowlark.workspace import new_workspace


def _land(spark, tables, ws, day_filter=None):
    """Customers as CSV files; order drops as JSON-lines files, one folder per landing day."""
    csv_write(read_input(spark, tables, "shop_customers"), ws.path("landing", "customers"))
    drops = read_input(spark, tables, "order_drops").withColumn("day", F.to_date("landed_at"))
    if day_filter is not None:
        drops = drops.where(day_filter)
    (drops.drop("source_file", "landed_at").write.mode("append").option("ignoreNullFields", "false")
     .partitionBy("day").json(ws.path("landing", "orders")))


def test_file_with_reordered_header_stops_the_stream(spark):
    ws = new_workspace(spark, "retail_header")
    folder = ws.path("landing", "customers")
    customers = spark.createDataFrame([("Ann", "1")], "customer_name STRING, customer_id STRING")
    customers.coalesce(1).write.option("header", "true").csv(folder)
    stream = stream_csv_files(spark, folder, "customer_id STRING, customer_name STRING", check_header=True)
    with pytest.raises(StreamingQueryException):
        stream_to_table(stream, ws.table("reordered"), ws.path("checkpoint"))
