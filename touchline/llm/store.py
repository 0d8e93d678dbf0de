"""Tables that an operator writes once and reads several times, in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from touchline.session import ensure_checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs only the tasks that it was running.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
