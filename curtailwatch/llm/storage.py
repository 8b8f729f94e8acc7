"""Intermediate tables of text jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curtailwatch.sources.workspace import fresh_folder, shared_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Costly results that several later steps use are computed once this way,
    and a lost executor costs only a re-read.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a checkpoint on shared storage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
