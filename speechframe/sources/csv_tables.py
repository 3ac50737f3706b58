"""Tables delivered as CSV files, read by a contract that declares their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators.contracts import CHECK_TYPES
from speechframe.session import cut_lineage

# Stands for an unquoted empty field, which is null; a quoted one is empty text.
NO_VALUE = "no value"


def read_delivery(
    spark: SparkSession, path: str, contract: list[tuple[str, int, str, str]]
) -> tuple[DataFrame, DataFrame]:
    """``(rows, damaged)`` of the CSV files in ``path``, whose columns are those of the contract.

    Quoted text may hold commas, quotes (doubled) and line breaks. A record is damaged when it has
    too few or too many fields, when a field can't be read as its declared type, or when the index
    or the time is missing. ``damaged`` holds its text as ``record`` and a ``reason``. A header
    that names other columns is an error. One task reads a file from start to end, as line breaks
    inside text hide where records begin, so large tables should come as many files.
    """
    columns = [f"`{name}` {CHECK_TYPES[kind]}" for name, _position, _role, kind in contract]
    reader = spark.read.schema(", ".join([*columns, "_record string"]))
    reader = reader.options(header=True, enforceSchema=False, multiLine=True, escape='"', nullValue=NO_VALUE, mode="PERMISSIVE")
    read = cut_lineage(reader.option("columnNameOfCorruptRecord", "_record").csv(path))
    reason = F.when(F.col("_record").isNotNull(), "fields do not match the contract")
    for name, _position, role, _kind in contract:
        if role in ("index", "timestamp"):
            reason = reason.when(F.col(f"`{name}`").isNull(), f"{name} is missing")
    names = [f"`{name}`" for name, *_ in contract]
    judged = read.withColumn("_reason", reason)
    text = F.coalesce("_record", F.to_csv(F.struct(*names), {"escape": '"'}))
    damaged = judged.where("_reason is not null").select(text.alias("record"), F.col("_reason").alias("reason"))
    return judged.where("_reason is null").select(*names), damaged
