"""Health metrics for external services, computed from their call logs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_HOUR, micros_between, utc_date


def normalize_call_log(log: DataFrame, source: str, called_at_col: str) -> DataFrame:
    """Project a service's call log to the `compute_source_health` input schema, dropping bodies."""
    return log.select(
        F.lit(source).alias("source"),
        "response_id",
        utc_date(called_at_col).alias("call_date"),
        "status_code",
        (micros_between(called_at_col, "landed_at") > MICROS_PER_HOUR).alias("is_late"),
    )


def compute_source_health(logs: Iterable[DataFrame]) -> DataFrame:
    """Count failed, throttled and late calls and duplicate deliveries per source and day."""
    deliveries = reduce(DataFrame.unionByName, logs)
    status = F.col("status_code")
    return (
        deliveries.groupBy(*deliveries.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("source", "call_date")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(status.isNull()).alias("network_errors"),
            F.count_if(status >= 400).alias("http_errors"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if("is_late").alias("late_calls"),
            F.sum(F.col("copies") - 1).alias("extra_copies"),
        )
        .withColumn("failure_rate", F.expr("(network_errors + http_errors) / calls"))
    )
