"""Sources: clinical tables read from files, the catalog, or a database, with declared types.

Every reader checks the columns a job needs *before* planning, so a missing or
mistyped column fails fast instead of halfway through a cluster job. Parquet
sources keep column pruning and filter pushdown: only the selected columns are
read, and later filters on them reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas


class SchemaError(ValueError):
    """A source lacks a required column or holds it with another type."""


def _check_columns(df: DataFrame, table: str, columns: Iterable[str], strict: bool) -> None:
    declared = schemas.TABLES[table]
    present = {f.name.lower(): f.dataType for f in df.schema.fields}
    columns = list(columns)
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise SchemaError(f"{table}: required columns missing: {missing}")
    if strict:
        wrong = {
            c: present[c.lower()].simpleString()
            for c in columns
            if present[c.lower()] != declared[c]
        }
        if wrong:
            want = {c: declared[c].simpleString() for c in wrong}
            raise SchemaError(f"{table}: columns with another type {wrong}; declared {want}")


def _coerce(col: str, source_type: T.DataType, target: T.DataType):
    c = F.col(col)
    if source_type == target:
        return c.alias(col)
    if isinstance(target, T.TimestampNTZType) and isinstance(source_type, T.TimestampType):
        # A zone-aware value read from a database: keep its wall-clock reading.
        return F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(col)
    return c.cast(target).alias(col)


def conform(df: DataFrame, table: str, columns: Iterable[str], strict: bool = True) -> DataFrame:
    """Select ``columns`` of ``table`` from ``df`` with their declared types.

    ``strict`` rejects a column held with another type (file sources); otherwise the
    column is cast, as for database sources whose drivers report their own types.
    """
    cols = list(columns)
    _check_columns(df, table, cols, strict)
    present = {f.name.lower(): f for f in df.schema.fields}
    declared = schemas.TABLES[table]
    out = []
    for c in cols:
        f = present[c.lower()]
        expr = _coerce(f.name, f.dataType, declared[c])
        out.append(expr.alias(c))
    return df.select(*out)


class ClinicalTables:
    """The clinical tables of one data set: a folder of Parquet files or catalog tables.

    ``root`` is a folder holding ``<table>.parquet`` (a file or a folder of files);
    with ``database`` set instead, tables are read from the session catalog.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, *,
                 database: str | None = None, fmt: str = "parquet",
                 names: Mapping[str, str] | None = None):
        if (root is None) == (database is None):
            raise ValueError("give exactly one of root or database")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.database = database
        self.fmt = fmt
        self.names = dict(names or {})

    def location(self, table: str) -> str:
        name = self.names.get(table, table)
        if self.root is not None:
            return f"{self.root}/{name}.{self.fmt}"
        return f"{self.database}.{name}"

    def raw(self, table: str) -> DataFrame:
        if self.root is not None:
            return self.spark.read.format(self.fmt).load(self.location(table))
        return self.spark.table(self.location(table))

    def read(self, table: str, columns: Iterable[str] | None = None) -> DataFrame:
        cols = list(columns) if columns is not None else list(schemas.TABLES[table])
        return conform(self.raw(table), table, cols, strict=True)

    # Shorthands for the tables scoring reads.
    def conditions(self, extra: Iterable[str] = ()) -> DataFrame:
        cols = list(dict.fromkeys([*schemas.SCORING_CONDITION_COLUMNS, *extra]))
        return self.read("condition_occurrence", cols)

    def persons(self, extra: Iterable[str] = ()) -> DataFrame:
        cols = list(dict.fromkeys([*schemas.SCORING_PERSON_COLUMNS, *extra]))
        return self.read("person", cols)


def scan_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six scoring columns of the diagnosis table, types declared and checked."""
    return ClinicalTables(spark, data_dir).conditions()


def scan_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and their zone-free birth times, types declared and checked."""
    return ClinicalTables(spark, data_dir).persons()


def _like_sized_ranges(count, total: int, low: int, high: int, parts: int) -> list[tuple[int, int, int]]:
    """(first key, last key, rows) of at most about twice ``parts`` ranges that hold like numbers of rows.

    ``count(low, high, width)`` gives the rows in each stretch of ``width`` keys. Stretches that
    hold more than one part are counted again in finer steps, down to single keys.
    """
    wanted, todo, fine = -(-total // parts), [(low, high)], []
    while todo:
        first, last = todo.pop()
        width = max(1, -(-(last - first + 1) // (16 * parts)))
        for step, rows in count(first, last, width):
            start = first + step * width
            end = min(last, start + width - 1)
            if rows > wanted and end > start:
                todo.append((start, end))
            else:
                fine.append((start, end, rows))
    ranges: list[tuple[int, int, int]] = []
    for start, end, rows in sorted(fine):
        if ranges and ranges[-1][2] + rows <= wanted:
            ranges[-1] = (ranges[-1][0], end, ranges[-1][2] + rows)
        else:
            ranges.append((start, end, rows))
    return ranges


def balanced_predicates(load, key: str, num_partitions: int, split: str | None = None) -> list[str]:
    """Conditions that divide a database table into about ``num_partitions`` parts of like size.

    ``load`` runs a query in the database, which does the counting; only counts come back. A
    key with more rows than a part is divided further by the whole number in column ``split``.
    Every row meets exactly one condition, also without a key.
    """
    total, low, high = load(f"SELECT COUNT(*) AS n, MIN({key}) AS low, MAX({key}) AS high FROM {{source}}")[0]
    if low is None:
        return [f"{key} IS NULL", f"{key} IS NOT NULL"]

    def count(first: int, last: int, width: int) -> list[tuple[int, int]]:
        steps = f"SELECT FLOOR(({key} - {first}) / {width}) AS step FROM {{source}} WHERE {key} BETWEEN {first} AND {last}"
        return [(int(step), int(n)) for step, n in load(f"SELECT step, COUNT(*) AS n FROM ({steps}) steps GROUP BY step")]

    wanted, out = -(-int(total) // num_partitions), [f"{key} IS NULL"]
    ranges = _like_sized_ranges(count, int(total), int(low), int(high), num_partitions)
    for k, (first, last, rows) in enumerate(ranges):
        # The outer ranges are open, for rows that arrive between counting and reading.
        lower = f"{key} >= {first}" if k else None
        upper = f"{key} < {ranges[k + 1][0]}" if k + 1 < len(ranges) else None
        inside = " AND ".join(x for x in (lower, upper) if x) or f"{key} IS NOT NULL"
        lots = -(-rows // wanted) if split and first == last else 1
        if lots == 1:
            out.append(inside)
        else:
            out += [f"{inside} AND ABS(MOD({split}, {lots})) = {lot}" for lot in range(lots)] + [f"{inside} AND {split} IS NULL"]
    return out


def read_jdbc(spark: SparkSession, url: str, *, table: str | None = None, query: str | None = None,
              properties: Mapping[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, predicates: Sequence[str] | None = None,
              split_column: str | None = None) -> DataFrame:
    """Read a table or query result over JDBC, in parallel ranges of ``partition_column``.

    Column names come from the source. When bounds are not given, the database counts its rows
    by key, and each of about ``num_partitions`` tasks pulls a range that holds its share; a key
    with more rows than that is divided by ``split_column``, if the source has it. ``predicates``
    instead names each task's rows by a condition; together they must cover every row once.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    opts = dict(properties or {})
    source = table if table is not None else f"({query}) src"
    reader = spark.read.format("jdbc").option("url", url).options(**opts)
    if partition_column and num_partitions and num_partitions > 1 and not predicates:
        if lower_bound is None or upper_bound is None:
            columns = {c.lower(): c for c in reader.option("dbtable", source).load().columns}
            quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
            split = columns.get((split_column or "").lower())

            def load(text: str) -> list:
                return [tuple(r) for r in reader.option("dbtable", f"({text.format(source=source)}) counted").load().collect()]

            predicates = balanced_predicates(load, quote(columns[partition_column.lower()]), num_partitions, quote(split) if split else None)
        else:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower_bound))
                      .option("upperBound", str(upper_bound))
                      .option("numPartitions", str(num_partitions)))
    df = (spark.read.jdbc(url, source, predicates=list(predicates), properties=opts) if predicates
          else reader.option("dbtable", source).load())
    # Databases fold identifiers to upper case; expose lower-case names.
    return df.toDF(*[c.lower() for c in df.columns])
