"""Ingest snapshot segments as they land, surviving stops without loss or double counting.

Source: a folder where raw snapshot lines land as Parquet (columns of the
``snapshot_lines`` table), read with ``readStream``; progress is kept in the
query's checkpoint, so a restart resumes after the last committed batch.

Each micro-batch (``foreachBatch``):

1. stages its raw lines under ``staged/epoch=<id>/file_name=<segment>/``;
2. re-evaluates every segment it touched from *all* of that segment's staged
   lines (partition pruning on ``file_name`` keeps this proportional to the
   touched segments) -- header check, field checks, typed rows, quarantine;
3. writes those results under ``.../epoch=<id>/``.

Every write targets its own epoch folder and overwrites it, so a batch that
is replayed after a crash replaces its own output instead of adding to it.
Readers keep, per segment, the results of the latest epoch that touched it.
Because a segment is always judged on all of its lines seen so far, the
order in which segments or lines arrive does not change the final result.
Photos are upserted by ``photo_id`` at read time: across all current
segments, the row with the smallest ``sighting_uuid`` wins (a partial
aggregate, as in the batch load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas
from sightline.functions.frames import side_by_side
from sightline.operators.photos import dedup_photos
from sightline.sources import fs, snapshot

SEGMENT_SCHEMA = "file_name string, table_name string, header_ok boolean, lines_read bigint, lines_rejected bigint"


def _paths(state: str) -> dict[str, str]:
    s = state.rstrip("/")
    return {"staged": f"{s}/staged", "segments": f"{s}/segments", "quarantine": f"{s}/quarantine",
            **{t: f"{s}/rows/{t}" for t in schemas.CORE_TABLES}}


def segment_results(lines: DataFrame) -> dict[str, DataFrame]:
    """Per segment: metrics, typed rows (with file_name) and quarantined lines."""
    classified = snapshot.classify(lines)
    rejected = ~F.col("fields_ok") | (F.size("bad") > 0)
    out = {}
    for t in schemas.CORE_TABLES:
        ok = classified.where((F.col("table_name") == t) & F.col("header_ok") & ~rejected)
        out[t] = ok.select("file_name", *[snapshot.typed_value(F.get(F.col("f"), i), f).cast(f.dataType).alias(f.name)
                                          for i, f in enumerate(schemas.TABLES[t].fields)])
    counts = classified.where("header_ok").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("read"), F.count_if(rejected).alias("rej"))
    out["segments"] = snapshot.segment_headers(lines).join(counts, "file_name", "left").select(
        "file_name", "table_name", "header_ok",
        F.when(F.col("header_ok"), F.coalesce("read", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("lines_read"),
        F.when(F.col("header_ok"), F.coalesce("rej", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("lines_rejected"))
    out["quarantine"] = snapshot.quarantine(lines, classified)
    return out


def process_batch(spark: SparkSession, state: str, batch: DataFrame, epoch: int) -> None:
    """Stage one micro-batch and re-evaluate the segments it touched (idempotent per epoch)."""
    p = _paths(state)
    batch.select(*[f.name for f in schemas.SNAPSHOT_LINES.fields]) \
        .write.mode("overwrite").partitionBy("file_name").parquet(f"{p['staged']}/epoch={epoch}")
    touched = batch.select("file_name").distinct()
    staged = spark.read.parquet(p["staged"]).where(F.col("epoch") <= epoch)
    # All lines seen so far of the touched segments; a line replayed in two epochs counts once.
    lines = staged.join(touched, "file_name", "left_semi").dropDuplicates(["line_id"]) \
        .select(*[f.name for f in schemas.SNAPSHOT_LINES.fields])
    results = segment_results(lines)
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{p[name]}/epoch={epoch}")


def _latest(spark: SparkSession, state: str, name: str, schema=None) -> DataFrame | None:
    p = _paths(state)
    if not fs.exists(spark, p["segments"]):
        return None
    segs = spark.read.parquet(p["segments"])
    last = segs.groupBy("file_name").agg(F.max("epoch").alias("epoch"))
    if name == "segments":
        return segs.join(last, ["file_name", "epoch"], "left_semi")
    if not fs.exists(spark, p[name]):
        return None
    df = spark.read.parquet(p[name])
    return df.join(last, ["file_name", "epoch"], "left_semi")


def current_tables(spark: SparkSession, state: str) -> dict[str, DataFrame]:
    """The ingested tables so far, photos upserted by photo_id (smallest sighting_uuid wins)."""
    out = {}
    for t in schemas.CORE_TABLES:
        df = _latest(spark, state, t)
        cols = [f.name for f in schemas.TABLES[t].fields]
        out[t] = spark.createDataFrame([], schemas.nullable(schemas.TABLES[t])) if df is None else df.select(*cols)
    out["photos"] = dedup_photos(out["photos"])
    return out


def stream_summary(spark: SparkSession, state: str) -> DataFrame:
    """The load summary of everything ingested so far (same rules as the batch load)."""
    segs = _latest(spark, state, "segments")
    names = spark.createDataFrame([(t,) for t in schemas.CORE_TABLES], "table_name string")
    if segs is None:
        segs = spark.createDataFrame([], SEGMENT_SCHEMA)
    per_table = segs.groupBy("table_name").agg(
        F.count_if(~F.col("header_ok")).alias("segments_rejected"),
        F.sum("lines_read").alias("lines_read"), F.sum("lines_rejected").alias("lines_rejected"))
    tables = current_tables(spark, state)
    parts = []
    for t in schemas.CORE_TABLES:
        loaded = side_by_side(tables[t].agg(F.count(F.lit(1)).alias("rows_loaded")),
                              snapshot.duplicate_key_rows(tables[t], t)) \
            .select(F.lit(t).alias("table_name"), "rows_loaded", F.col("d").alias("duplicate_key_rows"))
        parts.append(loaded)
    loaded = parts[0]
    for p in parts[1:]:
        loaded = loaded.unionByName(p)
    out = names.join(per_table, "table_name", "left").join(loaded, "table_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("table_name", *[F.coalesce(c, zero).cast("bigint").alias(c) for c in snapshot.LOAD_COLUMNS[1:]])


def quarantined(spark: SparkSession, state: str) -> DataFrame | None:
    return _latest(spark, state, "quarantine")


def start_ingest(spark: SparkSession, landing: str, state: str, checkpoint: str | None = None,
                 files_per_batch: int | None = None, available_now: bool = True):
    """Start the streaming ingest of ``landing`` into ``state``; returns the StreamingQuery.

    ``available_now`` processes everything present and stops (a scheduled
    catch-up run); otherwise the query keeps running and picks up new files.
    """
    reader = spark.readStream.schema(schemas.SNAPSHOT_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: process_batch(spark, state, df, epoch)) \
        .option("checkpointLocation", checkpoint or f"{state.rstrip('/')}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
