"""Continuous validation of landing lines, merged on read.

Each micro-batch validates only its own lines: invalid lines go to the
quarantine folder, valid lines are typed and reduced to one candidate per
tx_id, and both are written as ``batch_id=N`` (overwritten when a batch is
replayed after a restart).  The ledger is the greatest candidate per tx_id
over all batches, resolved when it is read; because that reduction is
associative the result equals validating the whole feed at once, while the
work per batch grows only with the batch.  Lines delivered twice collapse in
both outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schema
from ledgerwatch.sources import feed


def ingest_outputs(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ledger rows and the quarantine as published so far."""
    candidates = spark.read.parquet(f"{state_dir}/candidates").drop("batch_id")
    transfers = feed.latest_candidates(candidates).select(*schema.TRANSFER_COLUMNS)
    quarantine = (
        spark.read.parquet(f"{state_dir}/quarantine")
        .select("source_file", "line_no", "reason")
        .distinct()
    )
    return transfers, quarantine


def stream_feed_ingest(
    spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate and type every landing file now in ``source_dir``.

    Running again with the same ``state_dir`` resumes from the checkpoint.
    Returns the ledger rows and the quarantine (see ``ingest_outputs``).
    """
    reader = spark.readStream.schema(schema.TRANSFER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        feed.feed_quarantine(lines).write.mode("overwrite").parquet(
            f"{state_dir}/quarantine/batch_id={batch_id}"
        )
        feed.latest_candidates(feed.candidate_rows(lines)).write.mode("overwrite").parquet(
            f"{state_dir}/candidates/batch_id={batch_id}"
        )
        lines.unpersist()

    (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return ingest_outputs(spark, state_dir)
