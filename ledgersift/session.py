"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.app.name": "ledgersift",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and cluster sizing are left to ``spark-submit``."""
    conf = SparkConf().setAll({**_DEFAULT_SPARK_CONF, **(overrides or {})}.items())
    return SparkSession.builder.config(conf=conf).getOrCreate()
