"""Result columns beside the id of each document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def beside_id(documents: DataFrame, columns: str) -> StructType:
    """The doc_id column of `documents`, of whatever type, and further columns given as DDL."""
    return StructType([documents.schema["doc_id"], *StructType.fromDDL(columns).fields])


def keep_rows(documents: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str | Column) -> DataFrame:
    """The rows of `documents`, all columns unchanged, whose judgement meets a condition.

    Whole rows travel through `judge` in the place of their ids, so no join brings
    judgement and row together again, and no column name can clash.
    """
    judged = judge(documents.select(F.struct("*").alias("doc_id"), "text"))
    return judged.where(condition).select("doc_id.*")
