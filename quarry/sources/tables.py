"""Scanning, validating, staging and naming tables (Parquet throughout)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from quarry.functions.columns import quote_name
from quarry.session import work_dir
from quarry.sources.schemas import declared_schema


class SchemaMismatch(ValueError):
    """An input does not carry the declared columns and types."""


def validate_schema(df: DataFrame, expected: StructType | str, strict_extra: bool = False) -> DataFrame:
    """Fail unless ``df`` has every expected column with the expected type.

    Returns ``df`` projected to the expected columns, in declared order.
    """
    if isinstance(expected, str):
        expected = StructType.fromDDL(expected)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name!r}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name!r} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if strict_extra:
        extra = set(actual) - {f.name for f in expected.fields}
        problems += [f"unexpected column {name!r}" for name in sorted(extra)]
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[quote_name(f.name) for f in expected.fields])


def scan_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a whole Parquet table; with a schema, check it before any work."""
    df = spark.read.parquet(path)
    return df if schema is None else validate_schema(df, schema)


def read_declared(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet`` and check its declared schema."""
    return scan_table(spark, f"{tables_dir.rstrip('/')}/{table}.parquet", declared_schema(table))


def read_if_exists(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as err:
        # A first write that broke off leaves a folder without any table file.
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def spread(df: DataFrame) -> DataFrame:
    """Give per-row decoding work (HTML, JSON bodies) at least one task per core.

    Decoding costs far more per row than a scan, so a table stored in a few
    large files would otherwise be decoded by a few tasks. Inputs that
    already have enough partitions are left alone (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def stage_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a frame reading it back.

    The returned frame's lineage starts at the written files, so later stages
    never recompute the inputs, and a lost executor only re-reads files.
    """
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_typed_table(df: DataFrame, name: str, types: dict[str, str], path: str | None = None) -> DataFrame:
    """Cast columns to declared types, write them once and expose a temp view.

    ``types`` maps column names to SQL type names; other columns keep theirs.
    """
    spark = df.sparkSession
    typed = df.select(*[F.col(quote_name(c)).cast(types[c]).alias(c) if c in types
                        else F.col(quote_name(c)) for c in df.columns])
    target = path or work_dir(spark, name)
    staged = stage_table(typed, target)
    staged.createOrReplaceTempView(name)
    return staged


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` and return the frame selecting from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
