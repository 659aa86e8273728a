"""Readers for the crash extracts: CSV with a header, or any named file format.

Columns are bound by name, never by position, and converted to the declared types with
``try_cast``: a value that does not fit its type becomes NULL and the row is kept. CSV is
read as text first, so ZIP codes keep their leading zeros and ``'NA'`` stays text; only
an empty field is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.schemas import TABLE_NAMES, schema_of, text_schema_of

FORMATS = ("csv", "parquet", "json", "orc")

# CSV dialect used for reading and writing: RFC 4180 quoting (a quote inside a quoted
# field is doubled) and UTF-8 text.
CSV_OPTIONS = {"quote": '"', "escape": '"', "encoding": "UTF-8"}

# Values may hold line breaks, so a file is read as a whole. `splittable` turns this off.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}


def check_format(fmt: str) -> str:
    """Return the lower-case format name, or raise ``ValueError`` for an unknown one."""
    name = (fmt or "").lower()
    if name not in FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return name


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast with ``try_cast``.

    Columns already of the declared type pass through untouched (Catalyst drops the cast),
    so column pruning and filter pushdown still reach the scan. A declared column missing
    from the input raises ``ValueError``; extra input columns are ignored.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    types = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        src = present[f.name.lower()]
        c = F.col(f"`{src}`")
        if types[src] != f.dataType.simpleString():
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _load(spark: SparkSession, path: str, fmt: str, **options) -> DataFrame:
    try:
        return spark.read.format(fmt).options(**options).load(path)
    except Exception as err:
        raise ValueError(f"cannot read {fmt} input at {path!r}: {err}") from err


def _files_by_header(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """The files of each first line. Only that line is read, by the storage classes that Spark itself uses."""
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(settings)
    found: dict[str, list[str]] = {}
    for file in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream, codec = path.getFileSystem(settings).open(path), codecs.getCodec(path)
        text = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        stream.close()
        if line is not None:  # an empty file has no header and no rows
            found.setdefault(line, []).append(file)
    return found


def scan_csv(
    spark: SparkSession, path: str, table: str | None = None, schema: StructType | None = None, splittable: bool = False
) -> DataFrame:
    """Read CSV files with a header line into the declared schema of ``table`` (or ``schema``).

    Fields are read as text and bound by header name, then typed. Files of one folder may order their columns
    differently: those with the same header are read together. With neither ``table`` nor ``schema`` every column stays text.
    A missing path raises ``ValueError`` naming it.

    Quoted values may hold line breaks, for which Spark reads each file in one task. Pass ``splittable=True`` for large
    files known to have none, and Spark reads parts of a file in parallel.
    """
    options = {"header": "true", "inferSchema": "false", "enforceSchema": "false", **(CSV_OPTIONS if splittable else CSV_READ_OPTIONS)}
    df = _load(spark, path, "csv", **options)
    files = df.inputFiles()
    groups = list(_files_by_header(spark, files).values()) if len(files) > 1 else []
    target = schema if schema is not None else (schema_of(table) if table else None)
    parts = [spark.read.options(**options).csv(group) for group in groups] if len(groups) > 1 else [df]
    return reduce(DataFrame.unionByName, [conform(part, target) if target is not None else part for part in parts])


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, letting Spark infer each column's type from the data.

    This costs an extra pass over the files, turns all-digit text such as ZIP codes into
    numbers (losing leading zeros) and may read bare times as timestamps; prefer
    :func:`scan_csv` with a declared schema for the crash tables.
    """
    return _load(spark, path, "csv", header="true", inferSchema="true", **CSV_READ_OPTIONS)


def scan_format(spark: SparkSession, path: str, fmt: str, table: str | None = None) -> DataFrame:
    """Read ``path`` in a named format (csv, parquet, json or orc), typed as ``table`` declares.

    An unknown format or a missing path raises ``ValueError``.
    """
    fmt = check_format(fmt)
    if fmt == "csv":
        return scan_csv(spark, path, table)
    if fmt == "json" and table:
        # Bind JSON fields by name as text, then type them like every other format.
        try:
            df = spark.read.schema(text_schema_of(table)).json(path)
        except Exception as err:
            raise ValueError(f"cannot read json input at {path!r}: {err}") from err
        return conform(df, schema_of(table))
    df = _load(spark, path, fmt)
    return conform(df, schema_of(table)) if table else df


def table_paths(root: str, fmt: str = "parquet", names=TABLE_NAMES) -> dict[str, str]:
    """Paths of the crash tables laid out as ``{root}/{name}.{fmt}``."""
    fmt = check_format(fmt)
    root = root.rstrip("/")
    return {name: f"{root}/{name}.{fmt}" for name in names}


def load_tables(spark: SparkSession, paths: Mapping[str, str], fmt: str = "csv") -> dict[str, DataFrame]:
    """Open every crash table in ``paths`` with one shared format, typed as declared.

    Nothing is scanned beyond what the format needs to resolve its columns; the returned
    DataFrames are lazy. A missing path or an unknown format raises ``ValueError``.
    """
    fmt = check_format(fmt)
    unknown = [name for name in paths if name not in TABLE_NAMES]
    if unknown:
        raise ValueError(f"unknown crash tables {unknown}; expected names from {', '.join(TABLE_NAMES)}")
    return {name: scan_format(spark, path, fmt, name) for name, path in paths.items()}


def open_tables(spark: SparkSession, root: str, fmt: str = "parquet", names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Open the crash tables stored as ``{root}/{name}.{fmt}``."""
    return load_tables(spark, table_paths(root, fmt, names), fmt)
