"""The warehouse loads driven by Structured Streaming.

Lines arrive as files in a folder; each micro-batch is applied by the batch
loads inside ``foreachBatch``.  The loads are idempotent (loaded ids are
skipped, minted members are matched again), so a batch replayed after a
failure or restart changes nothing, and the streaming checkpoint tells the
query where to resume.  Batches must arrive in file-position order, as the
files are named or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drydock.plans.loads import enrich, load_voyage_file
from drydock.schema import FILE_SCHEMAS
from drydock.sources.warehouse import Warehouse, open_warehouse


def _file_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(FILE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def stream_voyage_file(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, files_per_batch: int = 1
) -> Warehouse:
    """Load voyage-file lines arriving in ``source_dir`` into the warehouse at ``root``.

    Each micro-batch is a voyage-file load against the warehouse as earlier
    batches left it; a batch with a malformed line to load stops the stream
    before that batch writes anything.
    """

    def per_batch(batch: DataFrame, epoch: int) -> None:
        load_voyage_file(open_warehouse(spark, root), batch, label=f"csv-lote-{epoch}")

    query = (
        _file_stream(spark, source_dir, "viagens_csv", files_per_batch)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return open_warehouse(spark, root)


def stream_conditions(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, files_per_batch: int = 1
) -> Warehouse:
    """Merge conditions lines arriving in ``source_dir`` into the fact table.

    Each batch is one enrichment: its last line per voyage id overwrites the
    fact, and a batch with a malformed line stops the stream before it writes
    anything, while earlier batches stay merged.  A batch replayed after a
    stop writes the same values again.
    """

    def per_batch(batch: DataFrame, epoch: int) -> None:
        enrich(open_warehouse(spark, root), batch, label=f"condicoes-lote-{epoch}")

    query = (
        _file_stream(spark, source_dir, "condicoes_csv", files_per_batch)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return open_warehouse(spark, root)
