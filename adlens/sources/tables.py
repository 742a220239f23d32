"""Table readers.

``read_table`` reads any Spark source, lower-cases column names, checks the
columns a job needs against the declared schema and casts them to the
declared types.  Checking happens on the file footer schema, before any data
is read, so a missing or retyped column fails fast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from adlens import schemas
from adlens.sources.session import use_utc

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


def read_source(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Load any Spark source and lower-case its column names.

    ``fmt='jdbc'`` with ``query=`` or ``dbtable=`` options reads a warehouse
    table or a pushed-down query; the default reads Parquet files at ``path``.
    """
    reader = spark.read.format(fmt).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    return df.toDF(*[c.lower() for c in df.columns])


class SchemaMismatch(ValueError):
    """A raw table lacks a required column or holds it with an incompatible type."""


def _compatible(found: DataType, declared: DataType) -> bool:
    if found == declared:
        return True
    if isinstance(declared, _INTEGRAL) and isinstance(found, _INTEGRAL):
        return True
    if isinstance(declared, LongType) and isinstance(found, DecimalType) and found.scale == 0:
        return True
    if isinstance(declared, _FRACTIONAL) and isinstance(found, _FRACTIONAL + _INTEGRAL):
        return True
    if isinstance(declared, TimestampType) and isinstance(found, (TimestampType, TimestampNTZType)):
        return True
    if isinstance(declared, DateType) and isinstance(found, DateType):
        return True
    if isinstance(declared, StringType) and isinstance(found, StringType):
        return True
    return False


def conform(df: DataFrame, declared: StructType, required=(), table: str = "table") -> DataFrame:
    """Select the declared columns, cast to the declared types.

    Raises :class:`SchemaMismatch` when a required column is missing or any
    present declared column has an incompatible type.  Optional columns that
    are absent come back as typed NULLs.
    """
    found = {f.name.lower(): f for f in df.schema.fields}
    missing = [c for c in required if c not in found]
    if missing:
        raise SchemaMismatch(f"{table}: missing required columns {missing}")
    bad = [
        f"{fld.name} is {found[fld.name].dataType.simpleString()}, expected {fld.dataType.simpleString()}"
        for fld in declared.fields
        if fld.name in found and not _compatible(found[fld.name].dataType, fld.dataType)
    ]
    if bad:
        raise SchemaMismatch(f"{table}: incompatible column types: {'; '.join(bad)}")
    cols = []
    for fld in declared.fields:
        if fld.name in found:
            src = F.col(f"`{found[fld.name].name}`")
            if found[fld.name].dataType != fld.dataType:
                src = src.cast(fld.dataType)
            cols.append(src.alias(fld.name))
        else:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read one raw log under its declared schema (see :mod:`adlens.schemas`)."""
    use_utc(spark)
    raw = read_source(spark, path, fmt, **options)
    return conform(raw, schemas.TABLES[table], schemas.REQUIRED.get(table, ()), table)


@dataclass
class LogTables:
    """The raw logs of one data folder, each read lazily under its declared schema.

    ``base`` holds one Parquet dataset per table, named ``<table>.parquet``.
    """

    spark: SparkSession
    base: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.base.rstrip('/')}/{table}.{self.fmt}"

    def read(self, table: str) -> DataFrame:
        """The table under its declared schema; read (and checked) once per object."""
        cache = self.__dict__.setdefault("_frames", {})
        if table not in cache:
            cache[table] = read_table(self.spark, self.path(table), table, self.fmt)
        return cache[table]

    @property
    def bids(self) -> DataFrame:
        return self.read("bid_events")

    @property
    def funnel(self) -> DataFrame:
        return self.read("ad_funnel")

    @property
    def views(self) -> DataFrame:
        return self.read("card_views")

    @property
    def predictions(self) -> DataFrame:
        return self.read("ranker_logs")

    @property
    def exposures(self) -> DataFrame:
        return self.read("arm_exposures")

    @property
    def stores(self) -> DataFrame:
        return self.read("store_tags")

    @property
    def request_lists(self) -> DataFrame:
        return self.read("request_lists")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal a table that has fewer parts than the cluster has cores over all of them, by ``key``.

    Meant for costly work on each row of a small table; a large one stays as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def normalize_decimals(df: DataFrame) -> DataFrame:
    """Scale-0 decimals become ``bigint``, other decimals ``double``; other columns pass through."""
    cols = []
    for fld in df.schema.fields:
        c = F.col(f"`{fld.name}`")
        if isinstance(fld.dataType, DecimalType):
            c = c.cast("bigint" if fld.dataType.scale == 0 else "double")
        cols.append(c.alias(fld.name))
    return df.select(*cols)
