"""Reading landed tables with their declared schemas, and writing built ones."""

from __future__ import annotations

import datetime
import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormledger import schemas

DECLARED = {
    "weather_daily": schemas.WEATHER_DAILY,
    "cities": schemas.CITIES,
    "country_codes": schemas.COUNTRY_CODES,
    "weather_payloads": schemas.WEATHER_PAYLOADS,
    "indicator_payloads": schemas.INDICATOR_PAYLOADS,
    "disaster_sheet": schemas.DISASTER_SHEET,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table of ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = DECLARED.get(name)
    return conform(df, schema) if schema is not None else df


def new_version(path: str) -> str:
    """A fresh version folder below ``path``: a UTC time stamp and a random suffix."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(path, f"version={stamp}-{uuid.uuid4().hex[:8]}")


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``; a store that cannot be reached raises instead of seeming empty."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and len(fs.listStatus(hpath)) > 0


def contents_tag(spark: SparkSession, path: str) -> str:
    """A short name for what a table holds now: it changes with the table's place, size and newest change."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    now = fs.getContentSummary(hpath)
    state = (path, now.getLength(), now.getFileCount(), fs.getFileStatus(hpath).getModificationTime())
    return hashlib.sha1(repr(state).encode()).hexdigest()[:12]


def mark_complete(spark: SparkSession, version: str) -> None:
    """Mark a version folder as wholly written, as Spark's own writers do."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(version, "_SUCCESS"))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Wholly written version folders below ``path``, newest first."""
    names = sorted((n for n in folder_names(spark, path) if n.startswith("version=")), reverse=True)
    return [v for v in (os.path.join(path, n) for n in names) if is_stored(spark, os.path.join(v, "_SUCCESS"))]


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path``; none when it is missing."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()] if fs.exists(hpath) else []


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest wholly written version folder below ``path``, or None when there is none."""
    return next(iter(_versions(spark, path)), None)


def add_folders(spark: SparkSession, source: str, target: str) -> None:
    """Move each partition folder of ``source`` into ``target`` in one step; folders already there stay as they are."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(source)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in fs.listStatus(at):
        name = folder.getPath().getName()
        goal = jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(target), name)
        if folder.isDirectory() and not fs.exists(goal) and not fs.rename(folder.getPath(), goal):
            raise OSError(f"could not move {name} into {target}")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and return it read back.

    Each run writes a new version folder and readers take the newest, so a
    table is replaced without deleting anything and a failed write never
    damages the version readers see.  Reading back cuts the lineage: later
    steps start from the stored files, not from a recomputation.
    """
    target = new_version(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table stored with :func:`replace_table`."""
    found = latest_version(spark, path)
    if found is None:
        raise FileNotFoundError(f"no stored version under {path}")
    return spark.read.parquet(found)


# Ends the name of a version that holds some partitions of a table only.
_PART = "-part"


def replace_partitions(df: DataFrame, path: str, by: str, whole: bool = False) -> DataFrame:
    """Store ``df`` by the values of ``by``; each of its partitions replaces what readers found before.

    Only partitions that ``df`` has rows of are written.  With ``whole``, all other
    partitions are gone as well.  Nothing is deleted: a run writes a new version
    folder and :func:`read_partitions` takes each partition from the newest version
    that has it, so a failed run changes nothing.  ``by`` must have few values.
    """
    df.write.partitionBy(by).parquet(new_version(path) + ("" if whole else _PART))
    return read_partitions(df.sparkSession, path, by, df.schema).select(df.columns)


def read_partitions(spark: SparkSession, path: str, by: str, schema: T.StructType | None = None) -> DataFrame:
    """The table stored with :func:`replace_partitions`, each partition as last written.

    Without rows a table can only be read with its ``schema``.
    """
    chosen: dict[str, str] = {}
    versions = _versions(spark, path)
    for version in versions:
        for name in folder_names(spark, version):
            if name.startswith(f"{by}="):
                chosen.setdefault(name, os.path.join(version, name))
        if not version.endswith(_PART):
            break
    if not versions:
        raise FileNotFoundError(f"no stored version under {path}")
    reader = spark.read.option("basePath", path)
    return (reader.schema(schema) if schema else reader).parquet(*(chosen.values() or versions[:1])).drop("version")


def replace_bucketed(df: DataFrame, path: str, key: str, order: list[str], buckets: int | None = None) -> DataFrame:
    """Store ``df`` in buckets by ``key``, sorted by ``order`` within them, as the newest version at ``path``.

    Joins, windows and groups by ``key`` over the stored table need no shuffle.  There
    are as many buckets as a shuffle has partitions, unless ``buckets`` says
    otherwise; each is written by one task as one file.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target = f"{new_version(path)}-{buckets}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(*order).option("path", target)
     .saveAsTable(_table_name(target)))
    return df.sparkSession.table(_table_name(target))


def read_bucketed(spark: SparkSession, path: str, key: str, order: list[str]) -> DataFrame:
    """The newest version of a table stored with :func:`replace_bucketed`, also from an earlier session."""
    found = latest_version(spark, path)
    if found is None:
        raise FileNotFoundError(f"no stored version under {path}")
    if not spark.catalog.tableExists(_table_name(found)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(found).schema)
        spark.sql(f"CREATE TABLE {_table_name(found)} ({columns}) USING parquet CLUSTERED BY ({key}) "
                  f"SORTED BY ({', '.join(order)}) INTO {found.rpartition('-')[2]} BUCKETS LOCATION '{found}'")
    return spark.table(_table_name(found))


def _table_name(version: str) -> str:
    return "stored_" + re.sub(r"\W", "_", os.path.basename(version).partition("=")[2]).lower()
