"""Streaming quality jobs: results that stay current as delivered files arrive.

Every job reads a folder of delivered files as a file stream, keeps its
progress in a checkpoint folder and writes its result so that a stop and a
restart from the checkpoint neither loses nor repeats a row:

* append-only results use the file sink, which commits each micro-batch
  exactly once;
* the live scorecard writes one card per batch, with the running totals
  from which the next batch goes on;
* the deliveries behind the table of latest rows are saved per batch under
  the batch id, so a replayed batch is not added twice.

State that must cover every row ever read (distinct rows for uniqueness)
lives in Spark's state store, kept in RocksDB, partitioned by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitas.functions.expressions import is_missing, is_present, nans_to_nulls, normalize_text
from qualitas.operators.quality import _breaks, range_violations, score_columns
from qualitas.operators.rules import QualityConfig
from qualitas.plans.latest import save_delivery
from qualitas.session import list_dir, path_exists

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless the session chose a provider."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_range_violations(stream: DataFrame, config: QualityConfig, key: list[str], out_path: str,
                            checkpoint: str, available_now: bool = True):
    """Append one row per broken rule of each arriving row (stateless)."""
    violations = range_violations(stream, config.rules, key).drop("side")
    writer = (violations.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _run(writer, available_now)


def stream_drop_duplicates(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append the first arrival of every distinct full row; later copies emit nothing."""
    use_rocksdb_state(stream.sparkSession)
    writer = (stream.dropDuplicates().writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _run(writer, available_now)


def stream_deliveries(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Append every batch to the deliveries from which ``read_latest`` takes the current rows.

    A batch is saved under its id, so one that is replayed after a restart
    isn't added twice.  No state is kept, and late rows need no care.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        save_delivery(nans_to_nulls(batch), root, str(batch_id))

    return _run(stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint), available_now)


def _scorecard_counts(stream: DataFrame, config: QualityConfig) -> DataFrame:
    """What arriving rows add to the totals behind the scores, as rows to sum.

    All branches read the same stream, so each batch counts the same rows in
    every total.  Only first arrivals pass ``dropDuplicates``, and only
    spellings not seen before are normalised.
    """
    one = F.lit(1).cast("long")

    def count_if(condition: Column) -> Column:
        return F.when(condition, one).otherwise(0)

    counts = stream.select(
        one.alias("rows"),
        *[count_if(is_missing(stream, c)).alias(f"miss_{i}") for i, c in enumerate(stream.columns)],
        *[count_if(is_present(stream, r.column)).alias(f"checked_{j}") for j, r in enumerate(config.rules)],
        *[count_if(_breaks(stream, r)).alias(f"invalid_{j}") for j, r in enumerate(config.rules)])
    firsts = [stream.dropDuplicates().select(one.alias("distinct_rows"))]
    if config.text_column:
        raw = stream.select(F.col(config.text_column).alias("raw")).where("raw is not null").dropDuplicates()
        norm = raw.select(normalize_text("raw").alias("norm")).dropDuplicates()
        firsts += [raw.select(one.alias("distinct_raw")), norm.select(one.alias("distinct_norm"))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), firsts, counts)


def stream_scorecard(stream: DataFrame, config: QualityConfig, path: str, checkpoint: str, available_now: bool = True):
    """Publish the four-dimension scorecard of every row read so far after each batch.

    A batch adds its counts to the totals stored with the card before it and
    writes a card of its own, so readers never meet a half-written one, and
    no earlier rows are read again.  ``read_scorecard`` gives the newest card.
    """
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    ncols = len(stream.columns)

    def publish(batch: DataFrame, batch_id: int) -> None:
        done = _published(spark, path)
        if batch_id in done:
            # Published before a restart: only the stream's own state is still to be saved.
            batch.write.format("noop").mode("overwrite").save()
            return
        if done:
            batch = batch.unionByName(spark.read.parquet(f"{path}/batch={max(done)}").limit(1).select("totals.*"))
        totals = batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in batch.columns])
        scores = zip(("Completeness", "Validity", "Uniqueness", "Consistency"), score_columns(config, ncols).values())
        card = F.array(*[F.struct(F.lit(d).alias("dimension"), s.alias("score_pct")) for d, s in scores])
        (totals.select(F.struct(*totals.columns).alias("totals"), F.inline(card))
         .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))

    return _run(_scorecard_counts(stream, config).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint),
                available_now)


def _published(spark: SparkSession, path: str) -> list[int]:
    """The batches whose card is complete."""
    batches = [int(name[6:]) for name in list_dir(spark, path) if name.startswith("batch=")]
    return [b for b in batches if path_exists(spark, f"{path}/batch={b}/_SUCCESS")]


def read_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """The newest published scorecard; empty before the first batch."""
    done = _published(spark, path)
    if not done:
        return spark.createDataFrame([], "dimension string, score_pct double")
    return spark.read.parquet(f"{path}/batch={max(done)}").select("dimension", "score_pct")
