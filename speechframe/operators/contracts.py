"""Feature-set contracts: derive one from a table's schema, and check a table against one.

A contract names the index (key) column, the timestamp column, the label and the typed
feature columns of a feature table. Deriving it reads only the schema (the Parquet
footer); checking a table is one aggregation over all rows that counts nulls, NaN
values and values that fail to cast to the declared type for every column at once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark type name -> contract type name.
CONTRACT_TYPES = {
    "string": "STRING",
    "int": "INTEGER",
    "bigint": "LONG",
    "float": "FLOAT",
    "double": "DOUBLE",
    "binary": "BINARY",
    "timestamp": "DATETIME",
    "timestamp_ntz": "DATETIME",
    "boolean": "BOOLEAN",
}
# Contract type name -> the Spark type values are cast to when checking.
CHECK_TYPES = {
    "STRING": "string",
    "INTEGER": "int",
    "LONG": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BINARY": "binary",
    "DATETIME": "timestamp_ntz",
    "BOOLEAN": "boolean",
}


def contract_rows(
    schema: T.StructType, index: str = "filename", timestamp: str = "timestamp", label: str = "emotion"
) -> list[tuple[str, int, str, str]]:
    """``(column_name, position, role, contract_type)`` for every column of ``schema``."""
    names = [f.name for f in schema.fields]
    for needed in (index, timestamp, label):
        if needed not in names:
            raise ValueError(f"the table has no {needed!r} column")
    roles = {index: "index", timestamp: "timestamp", label: "label"}
    rows = []
    for pos, f in enumerate(schema.fields):
        spark_type = f.dataType.simpleString()
        if spark_type not in CONTRACT_TYPES:
            raise ValueError(f"column {f.name!r} has type {spark_type}, which a contract cannot declare")
        rows.append((f.name, pos, roles.get(f.name, "feature"), CONTRACT_TYPES[spark_type]))
    return rows


def build_feature_contract(spark: SparkSession, table: DataFrame, **names) -> DataFrame:
    """The contract of ``table`` as rows ``column_name, position, role, contract_type``."""
    return spark.createDataFrame(
        contract_rows(table.schema, **names), "column_name string, position int, role string, contract_type string"
    )


def contract_document(rows: list[tuple[str, int, str, str]], source_path: str) -> str:
    """The contract as a YAML document: features, index columns and source."""
    lines = ["features:"]
    for name, _pos, role, ctype in rows:
        if role == "feature":
            lines += [f"- name: {name}", f"  type: {ctype.lower()}"]
    lines.append("index_columns:")
    for name, _pos, role, ctype in rows:
        if role == "index":
            lines += [f"- name: {name}", f"  type: {ctype.lower()}"]
    ts = [name for name, _p, role, _t in rows if role == "timestamp"]
    lines += ["source:", f"  path: {source_path}", "  timestamp_column:", f"    name: {ts[0]}", "  type: parquet"]
    return "\n".join(lines) + "\n"


def apply_feature_contract(table: DataFrame, contract: list[tuple[str, int, str, str]]) -> DataFrame:
    """Per contract column: presence, actual type, and counts of nulls, NaN and failed casts."""
    spark = table.sparkSession
    actual = {f.name: f.dataType for f in table.schema.fields}
    aggs = []
    for name, _pos, _role, ctype in contract:
        if name not in actual:
            continue
        c = F.col(f"`{name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n|{name}"))
        if isinstance(actual[name], (T.FloatType, T.DoubleType)):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"nan|{name}"))
        readable = c.try_cast(CHECK_TYPES[ctype]).isNotNull()
        try:
            table.select(readable)
        except AnalysisException:
            # No value of this type can be read as the declared one.
            readable = F.lit(False)
        aggs.append(F.count(F.when(c.isNotNull() & ~readable, 1)).alias(f"bad|{name}"))
    counts = table.agg(*aggs).first().asDict() if aggs else {}
    out = []
    for name, _pos, role, ctype in contract:
        if name not in actual:
            out.append((name, role, ctype, False, None, None, None, None))
            continue
        out.append(
            (
                name,
                role,
                ctype,
                True,
                actual[name].simpleString(),
                int(counts[f"n|{name}"]),
                int(counts.get(f"nan|{name}", 0)),
                int(counts[f"bad|{name}"]),
            )
        )
    return spark.createDataFrame(
        out,
        "column_name string, role string, contract_type string, present boolean, actual_type string, "
        "null_count bigint, nan_count bigint, failed_casts bigint",
    )
