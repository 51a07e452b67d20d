"""Parameterised SQL over named DataFrames."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, frames: dict[str, DataFrame], params: dict[str, Any] | None = None) -> DataFrame:
    """Run ``text`` with ``{name}`` references bound to DataFrames and ``:param`` markers
    bound to values.  Values are passed as SQL parameters, never spliced into the text."""
    return spark.sql(text, args=params or {}, **frames)
