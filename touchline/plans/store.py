"""Where jobs keep what serving needs (models, scaling statistics, vocabularies)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from touchline.session import ensure_checkpoint_dir


def artifact_dir(spark: SparkSession, name: str, data_dir: str, variant: str = "") -> str:
    """A folder under the session's shared checkpoint folder, per job and input data folder."""
    digest = hashlib.sha1((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:12]
    suffix = f"-{variant}" if variant else ""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/models/{name}/{digest}{suffix}"


def save_table(df: DataFrame, spark: SparkSession, name: str, data_dir: str, part: str) -> str:
    """Overwrite one small artifact table (statistics, vocabulary) and return its path."""
    path = f"{artifact_dir(spark, name, data_dir)}/{part}"
    df.write.mode("overwrite").parquet(path)
    return path
