"""Streaming maintenance of the mart families, the mart, the current shipment table and uploads.

What a stream has to remember lies in Spark's own state store. A distinct count is the number of keys seen for the first time:
the stream drops keys that it has seen in a cell, counts the others of each micro-batch, and appends these counts to a small
Parquet table. A reader adds them up. Late rows count on their own day whenever they come.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lastmile.functions.dates import date_to_key, key_to_date, utc_date
from lastmile.operators.current import latest_landings
from lastmile.operators.families import (
    ROW_SLOT,
    SHIPMENT_FAMILIES,
    SLOTS,
    attempt_flat,
    family_frame,
    prepare_attempt_tasks,
    shipment_flat,
)
from lastmile.operators.geo import with_destination_city
from lastmile.operators.mart import pivot_families
from lastmile.operators.skew import frequent_keys
from lastmile.operators.uploads import missing_columns, named_records, typed_records
from lastmile.plans.upload_jobs import APPENDED, RECORD_SCHEMA, record_rows
from lastmile.schema import DEFAULT_PARAMS, GRAIN, MEASURES, SHIPMENT_SCHEMA, TASK_SCHEMA, UPLOAD_LINES_SCHEMA, MartParams
from lastmile.session import fresh_dir, settings
from lastmile.sources.storage import committed_folders, mark_committed
from lastmile.sources.uploads import split_csv_line

CELL = ["family", *GRAIN]
# The slot of a fact that only says that its cell exists, even if nothing counts there.
PRESENT = "present"
COUNTS_SCHEMA = "family string, reporting_date long, destination_city string, seller_type string, payment_type string, slot string, new long, batch string"
# Parts that the rows of a frequent key are dealt into where two streams are joined.
JOIN_PARTS = 8
# The state has one part per core, and no fewer than these.
LEAST_PARTS = 8
# Sets that a day's shipments are dealt into while the day is open, so that none grows large.
ID_PARTS = 1024


# A micro-batch reads whole files up to this size, so that their number grows with the landings and not with their files.
BATCH_BYTES = 256 << 20
STATE_SETTINGS = {
    # Streams remember every key that they have counted, more than fits in an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keeping the number of rows costs a lookup for each row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def landing_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in a folder, read in arrival order: BATCH_BYTES at a time, or a number of files."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def _run(writer: DataStreamWriter, spark: SparkSession) -> None:
    """Process everything that is there now, then stop.

    Every part of the state is written anew in each micro-batch, however little it holds, so there is one part per core.
    A checkpoint keeps the number of parts that it began with.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(LEAST_PARTS, spark.sparkContext.defaultParallelism))
    with settings(spark, {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(parts)}):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def run_available(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process every file present now in micro-batches, then stop; resumes from the checkpoint."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    _run(writer, stream.sparkSession)


def _write_available(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Append every row that is available now to a Parquet folder, each exactly once."""
    writer = stream.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    _run(writer, stream.sparkSession)


def _facts(flat: DataFrame, key: str) -> DataFrame:
    """Family rows as one row per (cell, slot, counted key) whose condition holds; where none does, one for the cell itself."""
    held = [F.when(F.col(slot), F.struct(F.lit(slot).alias("slot"), F.col(key).alias("key"))) for slot in SLOTS]
    cell = F.when(~reduce(Column.__or__, map(F.col, SLOTS)), F.struct(F.lit(PRESENT).alias("slot"), F.lit("").alias("key")))
    return flat.select(*CELL, F.explode(F.array_compact(F.array(cell, *held))).alias("fact")).select(*CELL, "fact.*")


def _keep_counts(rows: DataFrame, out: str, checkpoint: str, name: str) -> None:
    """Append the number of rows per cell and slot of every micro-batch to the counts.

    A batch that is repeated after a failure appends the same counts under the same name; readers take them once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*CELL, "slot").agg(F.count("*").alias("new"))
        counts.withColumn("batch", F.lit(f"{name}-{batch_id}")).write.mode("append").parquet(out)

    run_available(rows, handle, checkpoint)


def _keep_distinct_counts(facts: DataFrame, work_dir: str, out: str) -> None:
    _keep_counts(facts.dropDuplicates([*CELL, "slot", "key"]), out, f"{work_dir}/checkpoint", "keys")


def _without_row_counts(flat: DataFrame) -> DataFrame:
    """Shipment rows without the slot that counts rows instead of keys."""
    return flat.withColumn(ROW_SLOT, F.lit(False))


def _read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Family rows (family, grain, m1..m6) as the streams have counted them so far."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(folder).distinct()
    sums = [F.coalesce(F.sum(F.when(F.col("slot") == slot, F.col("new"))), F.lit(0)).cast("long").alias(slot) for slot in SLOTS]
    return counts.groupBy(*CELL).agg(*sums)


def read_family_output(spark: SparkSession, folder: str, family: str) -> DataFrame:
    """The counts of one family that a stream keeps in a folder."""
    return family_frame(_read_counts(spark, folder), family)


def read_mart_output(spark: SparkSession, folder: str) -> DataFrame:
    """The mart that maintain_mart keeps in a folder."""
    return pivot_families(_read_counts(spark, folder))


# ---------------------------------------------------------------- single families


def _keep_row_counts(flat: DataFrame, work_dir: str, out: str) -> None:
    """The measure that counts landings, repeats included; nothing has to be remembered for it."""
    rows = flat.where(F.col(ROW_SLOT)).select(*CELL, F.lit(ROW_SLOT).alias("slot"))
    _keep_counts(rows, out, f"{work_dir}/row-checkpoint", "rows")


def maintain_shipment_family(
    spark: SparkSession,
    landing_dir: str,
    geo: DataFrame,
    work_dir: str,
    family: str = "conversion",
    params: MartParams = DEFAULT_PARAMS,
    files_per_batch: int | None = None,
) -> str:
    """Keep one shipment family's counts current as landings arrive; late rows update their own day.

    Returns the output folder, for read_family_output.
    """
    out = f"{work_dir}/out"
    located = with_destination_city(landing_stream(spark, landing_dir, SHIPMENT_SCHEMA, files_per_batch), geo, params)
    flat = shipment_flat(located, params, [family])
    _keep_distinct_counts(_facts(_without_row_counts(flat), "tracking_id"), work_dir, out)
    if family == "breach":
        _keep_row_counts(flat, work_dir, out)
    return out


def maintain_attempt_counts(
    spark: SparkSession,
    landing_dir: str,
    city_map: DataFrame,
    work_dir: str,
    params: MartParams = DEFAULT_PARAMS,
    files_per_batch: int | None = None,
) -> str:
    """Keep customer attempt counts current as task landings arrive, with a fixed tracking-city map.

    The map is written once per run, so each batch reads a table instead of recomputing it. Bulk consignments are salted.
    """
    out, map_dir = f"{work_dir}/out", fresh_dir(spark, "city_map")
    city_map.write.parquet(map_dir)
    hot = frequent_keys(spark.read.schema(TASK_SCHEMA).parquet(landing_dir), "tracking_id")
    prepared = prepare_attempt_tasks(landing_stream(spark, landing_dir, TASK_SCHEMA, files_per_batch), params)
    flat = attempt_flat(prepared, spark.read.schema(city_map.schema).parquet(map_dir), hot)
    _keep_distinct_counts(_facts(flat, "attempt_key"), work_dir, out)
    return out


# ---------------------------------------------------------------- the full mart


def _kept_frequent_ids(spark: SparkSession, task_dir: str, work_dir: str) -> list[str]:
    """Tracking ids that held many of the task rows when the stream first started.

    They are kept beside the checkpoint, because a restart has to deal their rows as the state already holds them.
    """
    kept = f"{work_dir}/frequent-ids"
    if not committed_folders(spark, kept):
        ids = frequent_keys(spark.read.schema(TASK_SCHEMA).parquet(task_dir), "tracking_id")
        spark.createDataFrame([(i,) for i in ids], "tracking_id string").coalesce(1).write.mode("append").parquet(f"{kept}/ids")
        mark_committed(spark, kept, kept)
    return [row[0] for row in spark.read.schema("tracking_id string").parquet(f"{kept}/ids").collect()]


def _dealt(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(JOIN_PARTS)).cast("int")


def _every_part() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1)))


def maintain_mart(
    spark: SparkSession,
    shipment_dir: str,
    task_dir: str,
    geo: DataFrame,
    work_dir: str,
    params: MartParams = DEFAULT_PARAMS,
    files_per_batch: int | None = None,
) -> str:
    """Keep the full-history mart current while shipment and task landings stream in.

    Tasks and the cities of shipments are joined as streams, so a task counts in each city of its shipment, whichever arrives
    first. A task whose shipment has no city is in no mart row. Returns the output folder, for read_mart_output.
    """
    out = f"{work_dir}/out"
    located = with_destination_city(landing_stream(spark, shipment_dir, SHIPMENT_SCHEMA, files_per_batch), geo, params)
    flat = shipment_flat(located, params, SHIPMENT_FAMILIES, dated_only=True)

    cities = located.where("destination_city IS NOT NULL").select(F.col("tracking_id").alias("shipment"), "destination_city")
    # A bulk consignment's tasks are dealt into parts, each with all of its cities.
    frequent = _kept_frequent_ids(spark, task_dir, work_dir)
    parts = F.when(F.col("shipment").isin(frequent), F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))).otherwise(F.array(F.lit(0)))
    cities = cities.dropDuplicates(["shipment", "destination_city"]).withColumn("city_part", F.explode(parts))
    tasks = prepare_attempt_tasks(landing_stream(spark, task_dir, TASK_SCHEMA, files_per_batch), params)
    dealt = F.when(F.col("tracking_id").isin(frequent), _dealt(["attempt_key", "reporting_date"])).otherwise(F.lit(0))
    tasks = tasks.withColumn("part", dealt)
    attempts = tasks.join(cities, (F.col("tracking_id") == F.col("shipment")) & (F.col("part") == F.col("city_part")))
    attempts = attempts.withColumn("family", F.lit("attempts"))

    facts = _facts(_without_row_counts(flat), "tracking_id").unionByName(_facts(attempts, "attempt_key"))
    _keep_distinct_counts(facts, work_dir, out)
    _keep_row_counts(flat, work_dir, out)
    return out


# ---------------------------------------------------------------- current shipment table


def maintain_current_shipments(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None) -> str:
    """Merge streaming shipment landings into the current-state table keyed by tracking id, for read_current.

    The stream holds each shipment's latest landing as its state and appends those that changed.
    """
    current = f"{work_dir}/current"
    latest = latest_landings(landing_stream(spark, landing_dir, SHIPMENT_SCHEMA, files_per_batch))
    run_available(latest, lambda batch, _: batch.write.mode("append").parquet(current), f"{work_dir}/checkpoint", "update")
    return current


# ---------------------------------------------------------------- uploads


def maintain_uploads(
    spark: SparkSession, landing_dir: str, files: DataFrame, store_dir: str, work_dir: str, files_per_batch: int | None = None
) -> str:
    """Append the records of uploads as their lines arrive, in any number of pieces, for read_streamed_uploads.

    A record waits until its upload's header is there, so the store ends equal to one ingest of complete uploads. Records
    with fractional counts are kept apart by their status, and rejected files are listed with their missing columns.
    """
    lines = landing_stream(spark, landing_dir, UPLOAD_LINES_SCHEMA, files_per_batch)
    heads = lines.where("line_no = 1").dropDuplicates(["upload_id"]).select(F.col("upload_id").alias("of_upload"), split_csv_line("line").alias("names"))
    complete = heads.where(F.size(missing_columns(F.col("names"))) == 0).withColumn("head_part", _every_part())
    body = lines.where("line_no > 1 AND line <> ''").withColumn("part", _dealt(["line_no"]))
    named = body.join(complete, (F.col("upload_id") == F.col("of_upload")) & (F.col("part") == F.col("head_part")))
    named = named.select("upload_id", "line_no", "names", split_csv_line("line").alias("fields"))
    _write_available(record_rows(typed_records(named_records(named))), f"{store_dir}/records", f"{work_dir}/checkpoint")

    rejected = heads.select(F.col("of_upload").alias("upload_id"), missing_columns(F.col("names")).alias("missing_columns"))
    rejected = rejected.where(F.size("missing_columns") > 0).join(files.select("upload_id", "file_name"), "upload_id")
    _write_available(rejected, f"{store_dir}/rejected_files", f"{work_dir}/rejected-checkpoint")
    return store_dir


def read_streamed_uploads(spark: SparkSession, store_dir: str) -> DataFrame:
    """The records that maintain_uploads has appended, without those set aside."""
    rows = spark.read.schema(RECORD_SCHEMA).parquet(f"{store_dir}/records").where(F.col("status") == APPENDED)
    return rows.select("upload_id", "line_no", *GRAIN, *MEASURES)


# ---------------------------------------------------------------- watermarked daily counts


def watermarked_daily_counts(
    spark: SparkSession,
    landing_dir: str,
    geo: DataFrame,
    work_dir: str,
    lateness_days: int = 7,
    params: MartParams = DEFAULT_PARAMS,
    files_per_batch: int = 4,
) -> str:
    """Distinct created shipments per day and city, each day closed once the stream's newest creation
    day is `lateness_days` past it; rows arriving for a closed day are dropped.

    Deduplication and the count are both bounded by the watermark, so state
    holds only open days. Output rows are appended once per closed day.
    Shipments are kept in sets, ID_PARTS a day: a lookup in the state for every single one costs more than all other steps.
    Days close between micro-batches, so these stay small: `files_per_batch` files each.
    """
    out = f"{work_dir}/out"
    stream = landing_stream(spark, landing_dir, SHIPMENT_SCHEMA, files_per_batch)
    located = with_destination_city(stream.select("tracking_id", "geo_key", "created_date_key"), geo, params)
    midnight_utc = F.timestamp_micros(F.unix_date(key_to_date("created_date_key")).cast("long") * F.lit(86_400_000_000))
    events = located.withColumn("created_at", midnight_utc).where(F.col("created_at").isNotNull())
    delay = f"{lateness_days} days"
    seen = F.collect_set(F.struct("tracking_id", "destination_city")).alias("seen")
    id_part = F.pmod(F.xxhash64("tracking_id"), F.lit(ID_PARTS)).alias("id_part")
    sets = events.withWatermark("created_at", delay).groupBy("created_at", id_part).agg(seen)
    unique = sets.select("created_at", F.explode("seen").alias("shipment")).select("created_at", "shipment.destination_city")
    counts = unique.groupBy(F.window("created_at", "1 day").alias("day"), "destination_city").agg(F.count("*").alias("shipments"))
    result = counts.select(
        date_to_key(utc_date(F.col("day.start"))).alias("created_date_key"),
        "destination_city",
        F.col("shipments").cast("long"),
    )
    _write_available(result, out, f"{work_dir}/checkpoint")
    return out
