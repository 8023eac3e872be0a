"""Jobs over the event log of the incremental pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transit_lakehouse.operators import quality
from transit_lakehouse.plans import inputs


def event_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expectation results per progress event with metrics, newest first."""
    return quality.quality_report(inputs.table(spark, data_dir, "event_log"))


def flow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output rows and dropped records of each progress event with metrics."""
    return quality.flow_metrics(inputs.table(spark, data_dir, "event_log"))


def flow_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final status, events and output rows of every flow in every pipeline update."""
    return quality.flow_run_status(inputs.table(spark, data_dir, "event_log"))


def expectation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expectation pass and fail counts per dataset, rule and UTC hour."""
    return quality.expectation_trend(inputs.table(spark, data_dir, "event_log"))
