"""Small constant tables built inside the JVM.

``spark.createDataFrame`` on a Python list yields a Python-backed RDD whose
rows are decoded by Python workers when the plan runs. Constant tables here
(the catalogue, band labels, guard pairs) are instead written as a SQL
``VALUES`` relation: a local relation that Catalyst folds, sizes exactly and
broadcasts without any Python process.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_literal(value) -> str:
    """A Spark SQL literal for a Python value (str, int, float, bool, date, list, None)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L" if abs(value) > 2**31 - 1 else str(value)
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, (list, tuple)):
        return "array(" + ", ".join(sql_literal(v) for v in value) + ")"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def local_frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with DDL ``schema`` ("a int, b string, ..."), as a local relation."""
    fields = [f.strip().split(None, 1) for f in schema.split(",")]
    if any(len(f) != 2 for f in fields):
        raise ValueError("schema must be 'name type, ...' without nested commas")
    rows = list(rows)
    casts = ", ".join(f"CAST({name} AS {typ}) AS {name}" for name, typ in fields)
    names = ", ".join(name for name, _ in fields)
    if not rows:
        nulls = ", ".join(f"CAST(NULL AS {typ}) AS {name}" for name, typ in fields)
        return spark.sql(f"SELECT {nulls}").where("FALSE")
    values = ",\n".join("(" + ", ".join(sql_literal(v) for v in r) + ")" for r in rows)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({names})")
