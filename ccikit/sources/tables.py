"""Stored tables that a later session can find and replace.

A session catalog may forget its tables when the session ends, while their files stay. So
every version of a table gets a folder of its own, ``<warehouse>/<name>.versions/<number>``,
and the name is pointed at the newest one once its files are complete. A note in the folder
says how the table is laid out; from it another session registers the table again.

Readers of the version before the newest are not disturbed. Versions older than that are
removed if this process wrote them; those of other processes stay.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..functions.local import sql_literal

NOTE = "_layout.json"
KEPT_VERSIONS = 2
_written: dict[str, list[str]] = {}


def _file(spark: SparkSession, path: str):
    """(file system, path) as the JVM names them."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def file_exists(spark: SparkSession, path: str) -> bool:
    files, place = _file(spark, path)
    return files.exists(place)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Paths of what lies in ``folder``, in order of their names; none if there is no such folder."""
    files, place = _file(spark, folder)
    if not files.exists(place):
        return []
    return [f"{folder}/{name}" for name in sorted(s.getPath().getName() for s in files.listStatus(place))]


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    files, place = _file(spark, path)
    out = files.create(place, False)
    out.writeUTF(text)
    out.close()


def _read_note(spark: SparkSession, path: str) -> str:
    files, place = _file(spark, path)
    source = files.open(place)
    try:
        return source.readUTF()
    finally:
        source.close()


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this process wrote."""
    files, place = _file(spark, folder)
    files.delete(place, True)


def _versions(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name.lower()}.versions"


def _new_version(spark: SparkSession, name: str) -> str:
    taken = children(spark, _versions(spark, name))
    number = int(taken[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if taken else 1
    return f"{_versions(spark, name)}/{number:08d}-{uuid.uuid4().hex[:8]}"


def _point(spark: SparkSession, name: str, note: dict) -> None:
    """Make ``name`` stand for the files that ``note`` describes."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    props = ", ".join(f"{sql_literal(k)} = {sql_literal(str(v))}" for k, v in note["properties"].items())
    spark.sql(f"CREATE TABLE {name} ({note['columns']}) USING parquet {note['layout']} "
              f"LOCATION {sql_literal(note['location'])}" + (f" TBLPROPERTIES ({props})" if props else ""))
    if note["layout"].startswith("PARTITIONED"):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def _publish(spark: SparkSession, name: str, folder: str, schema: StructType, location: str, layout: str = "",
             properties: Mapping[str, object] | None = None) -> DataFrame:
    """Complete version ``folder`` with its note, point ``name`` at it, and remove own old versions."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    note = {"columns": columns, "layout": layout, "location": location, "properties": dict(properties or {})}
    write_note(spark, f"{folder}/{NOTE}", json.dumps(note))
    _point(spark, name, note)
    own = _written.setdefault(_versions(spark, name), [])
    own.append(folder)
    while len(own) > KEPT_VERSIONS:
        remove_own(spark, own.pop(0))
    return spark.table(name)


@contextmanager
def _open_files(spark: SparkSession, number: int | None) -> Iterator[None]:
    """Let each writing task keep up to ``number`` files open. The writer takes this from the session only."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    if number:
        spark.conf.set(key, str(number))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def create_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), bucket_by: tuple[int, str] | None = None,
                 properties: Mapping[str, object] | None = None, n_parts: int | None = None) -> DataFrame:
    """Store the rows of ``df`` as the newest version of table ``name``; return the table.

    ``df`` may read the version it replaces. Until its files are complete the old version stays.
    A task sorts its rows by ``partition_by`` before it writes them. Where there are only a few
    parts, ``n_parts`` gives their number: a task then writes to all of them at once and holds no rows.
    """
    spark = df.sparkSession
    folder, layout = _new_version(spark, name), ""
    writer = df.write.format("parquet")
    if partition_by:
        writer, layout = writer.partitionBy(*partition_by), f"PARTITIONED BY ({', '.join(partition_by)})"
    if bucket_by:  # only a table can be written in buckets: register it for as long as that takes
        n, column = bucket_by
        layout = f"{layout} CLUSTERED BY ({column}) SORTED BY ({column}) INTO {n} BUCKETS".strip()
        unnamed = f"{name}_{uuid.uuid4().hex}"
        writer.bucketBy(n, column).sortBy(column).option("path", folder).saveAsTable(unnamed)
        spark.sql(f"DROP TABLE {unnamed}")
    else:
        with _open_files(spark, n_parts):
            writer.save(folder)
    return _publish(spark, name, folder, df.schema, folder, layout, properties)


def share_part(schema: StructType, name: str, parted_table: str, part: str) -> DataFrame:
    """Make table ``name`` stand for one partition (``column=value``) of another table, without copying it."""
    spark = SparkSession.active()
    return _publish(spark, name, _new_version(spark, name), schema, f"{location(spark, parted_table)}/{part}")


def location(spark: SparkSession, name: str) -> str:
    """The folder that holds the files of table ``name``."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether there is a table ``name``, here or left by another session; the latter is registered here."""
    if spark.catalog.tableExists(name):
        return True
    complete = [v for v in children(spark, _versions(spark, name)) if file_exists(spark, f"{v}/{NOTE}")]
    note = json.loads(_read_note(spark, f"{complete[-1]}/{NOTE}")) if complete else {}
    if note:
        _point(spark, name, note)
    return bool(note)


def drop_table(spark: SparkSession, name: str) -> None:
    """Forget table ``name`` for good: no later session will find it. Its files stay."""
    if table_exists(spark, name):
        write_note(spark, f"{_new_version(spark, name)}/{NOTE}", "{}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def append_rows(df: DataFrame, name: str) -> None:
    """Add rows to table ``name``, which is created if there is none."""
    if table_exists(df.sparkSession, name):
        df.write.mode("append").format("parquet").saveAsTable(name)
    else:
        create_table(df, name)
