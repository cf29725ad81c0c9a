"""Typed scans of stored and input tables.

Reads always use the declared schema. Parquet files are checked against it
from their footers before any data is read; JSON-lines files are parsed with
the declared schema in fail-fast mode. Nothing is inferred from the data.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, ByteType, StructField, StructType, TimestampNTZType,
                               TimestampType)

from .schemas import columns, struct_type

# File types a declared type may be read from without loss.
_WIDENING: dict[type, tuple[type, ...]] = {
    LongType: (IntegerType, ShortType, ByteType),
    IntegerType: (ShortType, ByteType),
    DoubleType: (FloatType, IntegerType, LongType),
    TimestampType: (TimestampNTZType,),
}

FOOTERS_AT_ONCE = 32


def _fits(file_type: DataType, declared: DataType) -> bool:
    if file_type == declared:
        return True
    return isinstance(file_type, _WIDENING.get(type(declared), ()))


def table_path(folder: str, name: str) -> str:
    """Where a table lives in a folder: ``name.parquet`` (file or folder), else ``name``."""
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return f"{folder.rstrip('/')}/{name}"


def _default_column(col) -> Column:
    return F.lit(col.default).cast(col.dtype)


def _files_by_schema(spark: SparkSession, name: str, path: str) -> list[tuple[StructType, list[str]]]:
    """The table's files, grouped by their own schema where defaults depend on it.

    Spark itself reads a column that a file lacks as null. So footers are only needed for columns with
    another default, and large raw logs have none. They are read side by side.
    """
    whole = spark.read.parquet(path)
    files = whole.inputFiles() if any(c.default is not None for c in columns(name)) else []
    if len(files) < 2:
        return [(whole.schema, [path])]
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def schema_of(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
            jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)), conf)
        footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return footer.getFooter().getFileMetaData().getSchema().toString()
        finally:
            footer.close()

    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, schema in zip(files, pool.map(schema_of, files)):
            groups.setdefault(schema, []).append(unquote(file))
    if len(groups) == 1:
        return [(whole.schema, [path])]
    return [(spark.read.parquet(own[0]).schema, own) for own in groups.values()]


def _typed_read(spark: SparkSession, name: str, file_schema: StructType, paths: list[str]) -> DataFrame:
    present = {f.name: f.dataType for f in file_schema.fields}
    for c in columns(name):
        if c.name in present and not _fits(present[c.name], c.dtype):
            raise ValueError(f"{name}.{c.name}: file type {present[c.name].simpleString()} "
                             f"does not fit declared type {c.dtype.simpleString()}")
    read = StructType([StructField(c.name, present[c.name]) for c in columns(name) if c.name in present])
    raw = (spark.read.schema(read) if read.fields else spark.read).parquet(*paths)
    return raw.select(*[(F.col(c.name).cast(c.dtype) if c.name in present else _default_column(c)).alias(c.name)
                        for c in columns(name)])


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Every row of a table's files, in declared column order and types.

    Where a file lacks a declared column, its rows take the declared default
    (null when none is declared); other files keep their stored values.
    Columns not declared are dropped; repeated rows are kept. A file column
    whose type does not fit the declared one fails the load, naming the column.
    """
    cols = columns(name)
    if fmt == "parquet":
        parts = [_typed_read(spark, name, schema, paths) for schema, paths in _files_by_schema(spark, name, path)]
        return reduce(DataFrame.union, parts)
    if fmt == "json":
        raw = (spark.read.schema(struct_type(name)).option("mode", "FAILFAST")
               .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]").json(path))
        # A JSON record cannot tell an absent key from a null one; both take
        # the declared default.
        return raw.select(*[
            (F.coalesce(F.col(c.name), _default_column(c)) if c.default is not None
             else F.col(c.name)).alias(c.name)
            for c in cols
        ])
    raise ValueError(f"unsupported format {fmt!r}")


def load_table_jdbc(spark: SparkSession, name: str, url: str, db_table: str | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Every row of a table held in a database, in declared columns and types.

    With ``partition_column`` (a numeric, date or timestamp column such as
    ``created_at``) and its bounds, the read is split into ``num_partitions``
    range queries that executors run in parallel; without it one task reads
    the whole table. Types are checked and defaults filled as for files.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", db_table or name)
              .option("sessionInitStatement", "SET TIME ZONE 'UTC'"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 1)))
    raw = reader.load()
    present = {f.name: f.dataType for f in raw.schema.fields}
    for c in columns(name):
        if c.name in present and not _fits(present[c.name], c.dtype):
            raise ValueError(f"{name}.{c.name}: database type {present[c.name].simpleString()} "
                             f"does not fit declared type {c.dtype.simpleString()}")
    return raw.select(*[
        (F.col(c.name).cast(c.dtype) if c.name in present else _default_column(c)).alias(c.name)
        for c in columns(name)])


class Tables:
    """Lazy, typed access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, name, table_path(self.folder, name), self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    Rows sharing a request_id are identical copies of one delivery, so whole
    rows are de-duplicated. Grouping by every column needs no aggregation
    buffer, which keeps it a hash aggregate with a map-side partial step:
    repeated deliveries collapse before the shuffle, with no sort.
    """
    return requests.distinct()
