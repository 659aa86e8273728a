"""Structured Streaming jobs over crash extract files that land in a folder over time.

Every job keeps its progress in a checkpoint folder: the file source records which files
it has taken, so a restart with the same checkpoint neither loses nor repeats a file.
Sinks are exactly-once: the Parquet file sink commits each micro-batch through its own
metadata log, the running-count jobs rewrite their complete (small) result table per
micro-batch, and the join of two streams writes a partition per micro-batch; both are
idempotent when a batch is replayed after a failure.

Each ``start_*`` function starts the stream and returns the ``StreamingQuery``: with
``available_now`` it processes what has landed and stops, otherwise it keeps running with
micro-batches every ``interval`` (for example ``"1 minute"``). Each ``run_*`` function
processes everything available now, waits, and returns the target table, which suits
scheduled incremental runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from crashlens.functions.scalar import row_digest
from crashlens.operators.joins import large
from crashlens.runtime import make_folder
from crashlens.schemas import PERSON_KEY, UNIT_KEY, schema_of, text_schema_of
from crashlens.sources.readers import CSV_READ_OPTIONS, check_format, conform
from crashlens.sources.writers import sink_format

#: What a charge learns from its person.
PERSON_DETAILS = ("PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID")


def _read_stream(spark: SparkSession, landing: str, table: str, fmt: str, max_files: int | None) -> DataFrame:
    fmt = check_format(fmt)
    # By default Spark skips files dated more than a week before the newest one seen. Extracts may arrive late.
    reader = spark.readStream.format(fmt).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fmt == "csv":
        # Fields bound by header name: every file's header is checked against the declared
        # columns (enforceSchema off), then values are typed with try_cast.
        raw = reader.schema(text_schema_of(table)).options(header="true", enforceSchema="false", **CSV_READ_OPTIONS).load(landing)
        return conform(raw, schema_of(table))
    if fmt == "json":
        return conform(reader.schema(text_schema_of(table)).load(landing), schema_of(table))
    return reader.schema(schema_of(table)).load(landing)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer


def _available_now(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def start_charge_ingest(
    spark: SparkSession, landing: str, target: str, checkpoint: str, fmt: str = "csv",
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Append every charges row of every landed file, typed as declared, to a Parquet table."""
    charges = _read_stream(spark, landing, "charges", fmt, max_files)
    writer = charges.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = _trigger(writer, available_now, interval)
    return writer.start(target)


def run_charge_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str, fmt: str = "csv") -> DataFrame:
    """Ingest all charge files landed so far and return the target table."""
    _available_now(start_charge_ingest(spark, landing, target, checkpoint, fmt))
    return spark.read.schema(schema_of("charges")).parquet(target)


def start_units_dedup_ingest(
    spark: SparkSession, landing: str, target: str, checkpoint: str, fmt: str = "parquet",
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct units row once, however many files repeat it, to a Parquet table.

    The rows already written are remembered in the stream's state store by a digest of the
    full row (NULL equal to NULL), which lives in the checkpoint and survives restarts. On large
    histories, run the session with the RocksDB state store provider so this state spills
    to local disk instead of executor memory.
    """
    units = _read_stream(spark, landing, "units", fmt, max_files)
    units = units.withColumn("_row", row_digest(units.columns)).dropDuplicates(["_row"]).drop("_row")
    writer = units.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = _trigger(writer, available_now, interval)
    return writer.start(target)


def run_units_dedup_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Ingest all units files landed so far without repeats and return the target table."""
    _available_now(start_units_dedup_ingest(spark, landing, target, checkpoint, fmt))
    return spark.read.schema(schema_of("units")).parquet(target)


def _overwrite_each_batch(target: str, fmt: str = "parquet"):
    def write(batch: DataFrame, _epoch: int) -> None:
        sink_format(batch, target, fmt)

    return write


def start_deaths_by_state(
    spark: SparkSession, landing: str, target: str, checkpoint: str, fmt: str = "parquet",
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Keep a running count of killed persons rows per driver licence state in ``target``."""
    persons = _read_stream(spark, landing, "persons", fmt, max_files)
    counts = (
        persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("n_killed"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(target))
    )
    writer = _trigger(writer, available_now, interval)
    return writer.start()


def run_deaths_by_state(spark: SparkSession, landing: str, target: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Fold all person files landed so far into the running counts and return them."""
    _available_now(start_deaths_by_state(spark, landing, target, checkpoint, fmt))
    return spark.read.parquet(target)


def start_speeding_charges_by_make(
    spark: SparkSession, landing: str, units: DataFrame, target: str, checkpoint: str, fmt: str = "csv",
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Keep a running count of speed-related charges per vehicle make in ``target``.

    A charge is speed-related when its text, upper-cased, contains ``SPEED``. Each charge
    is matched to the distinct (crash, unit, make) projections of the fixed ``units`` table
    on its unit key; charges without a matching unit are left out.
    """
    charges = _read_stream(spark, landing, "charges", fmt, max_files)
    speed = charges.where(F.upper(F.col("CHARGE")).contains("SPEED")).select(*UNIT_KEY)
    makes = units.select(*UNIT_KEY, "VEH_MAKE_ID").distinct().checkpoint()  # read by every micro-batch
    counts = speed.join(makes, UNIT_KEY, "inner").groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(target))
    )
    writer = _trigger(writer, available_now, interval)
    return writer.start()


def run_speeding_charges_by_make(
    spark: SparkSession, landing: str, units: DataFrame, target: str, checkpoint: str, fmt: str = "csv"
) -> DataFrame:
    """Fold all charge files landed so far into the running counts and return them."""
    _available_now(start_speeding_charges_by_make(spark, landing, units, target, checkpoint, fmt))
    return spark.read.parquet(target)


def _match_with_kept(spark: SparkSession, target: str, kept: str):
    columns = {"charges": schema_of("charges").fieldNames(), "persons": [*PERSON_KEY, *PERSON_DETAILS]}

    def write(batch: DataFrame, epoch: int) -> None:
        sides = {}
        for side, names in columns.items():
            rows = batch.where(F.col("_side") == side).select(*names)
            rows.write.mode("overwrite").parquet(f"{kept}/{side}/batch={epoch}")
            # Read with the caller's session: the stream's own cannot adapt the number of partitions to the rows.
            sides[side] = spark.read.schema(StructType([*rows.schema.fields, StructField("batch", LongType())])).parquet(f"{kept}/{side}")
        # Dealt out by the key of the join, persons are shuffled once for the grouping and the join.
        known = sides["persons"].repartition(*PERSON_KEY).groupBy(*columns["persons"]).agg(F.min("batch").alias("_since"))
        matches = sides["charges"].join(large(known), PERSON_KEY).where(F.greatest("batch", "_since") == epoch)
        matches.select(*columns["charges"], *PERSON_DETAILS).write.mode("overwrite").parquet(f"{target}/batch={epoch}")

    return write


def start_charges_with_persons(
    spark: SparkSession, charges_landing: str, persons_landing: str, target: str, checkpoint: str, fmt: str = "parquet",
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Append each charge with its person's type and licence to a Parquet table, whichever of the two arrives first.

    Charges and persons are kept as Parquet files in the checkpoint folder for as long as it takes: reports come in
    months apart. Each micro-batch joins all of them and appends the matches in which one of its own rows takes part, so
    few large micro-batches cost less than many small ones. A person re-reported with another type or licence gives a row
    for each. The matches of a micro-batch are the partition ``batch`` of the target, which is written anew if the
    micro-batch is repeated after a failure, so a target belongs to one checkpoint.
    """
    charges = _read_stream(spark, charges_landing, "charges", fmt, max_files)
    persons = _read_stream(spark, persons_landing, "persons", fmt, max_files).select(*PERSON_KEY, *PERSON_DETAILS)
    both = charges.withColumn("_side", F.lit("charges")).unionByName(persons.withColumn("_side", F.lit("persons")), allowMissingColumns=True)
    make_folder(spark, target)
    writer = (
        both.dropna(subset=PERSON_KEY)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_match_with_kept(spark, target, f"{checkpoint}/kept"))
    )
    return _trigger(writer, available_now, interval).start()


def run_charges_with_persons(
    spark: SparkSession, charges_landing: str, persons_landing: str, target: str, checkpoint: str, fmt: str = "parquet"
) -> DataFrame:
    """Match all charge and person files landed so far and return the target table."""
    _available_now(start_charges_with_persons(spark, charges_landing, persons_landing, target, checkpoint, fmt))
    columns = StructType([*schema_of("charges").fields, *(schema_of("persons")[c] for c in PERSON_DETAILS)])
    return spark.read.schema(columns).parquet(target).select(*columns.fieldNames())
