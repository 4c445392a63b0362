"""Streaming jobs over the extracts folder: the request feed is every file named
shop_requests*.parquet there, and files added later are picked up by the next run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.extracts import Extracts
from ..streaming import feed as FD


def _feed(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/shop_requests*.parquet"


def stream_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the request feed as files arrive: request table plus quarantine, each request
    once."""
    return FD.stream_request_ingest(spark, _feed(data_dir))


def stream_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the order audit log current as order updates arrive on the feed."""
    return FD.stream_audit_log(spark, _feed(data_dir), Extracts(spark, data_dir).shop_orders)


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep running stock per product current as line additions and removals arrive."""
    x = Extracts(spark, data_dir)
    return FD.stream_stock_levels(spark, _feed(data_dir), x.products, x.order_items)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide status requests as they arrive on the feed, equal to apply_status_changes
    over the whole feed."""
    return FD.stream_status_changes(spark, _feed(data_dir), Extracts(spark, data_dir).shop_orders)
