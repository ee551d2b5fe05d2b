"""Read a landing table as a stream and apply each micro-batch to the store exactly once.

Late data is never dropped, so these streams have no watermark. Their state is kept in store
tables instead, where it can grow, be queried, and be committed atomically with their output.
"""

import math
import uuid
from collections.abc import Callable
from copy import deepcopy

from pyspark.sql import DataFrame

from lowtide.files import HadoopFileSystem
from lowtide.plans.market import Market
from lowtide.sinks.store import Transaction, Store
from lowtide.sources.landing import get_landing_path
from lowtide.tables import Table

# Maximum fraction of a feed's bytes per micro-batch, so that a backfill checkpoints several times.
MAX_BATCH_SHARE = 0.4
_ARCHIVE_PARTS = 18

# Minimum batch size limit for a long-running stream, which may start on a nearly empty feed but must keep up later.
_LIVE_BATCH_BYTES = 2**33

# By default Spark ignores files over a week older than the newest it has seen, which could skip backfilled files.
_UNLIMITED_FILE_AGE = "365000d"


def read_feed(market: Market, table: Table) -> DataFrame:
    """Read a landing table as a stream of its existing files and any added to its directory later."""
    spark = market.spark
    source_path = get_landing_path(market.data_dir, table)
    reader = spark.readStream.schema(table.schema)
    if not HadoopFileSystem(spark, source_path).is_folder(source_path):
        source_path = _split_archive(market, table)
        reader = reader.option("recursiveFileLookup", True)
    batch_bytes = (
        int(HadoopFileSystem(spark, source_path).size(source_path) * MAX_BATCH_SHARE)
        + 1
    )
    if market.settings.stream_interval:
        batch_bytes = max(batch_bytes, _LIVE_BATCH_BYTES)
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    ).parquet(source_path)


def _split_archive(market: Market, table: Table) -> str:
    """Split a single-file landing table into part files, since a micro-batch reads at least one whole file.

    The parts are published atomically under the source file's version, so a restart reuses them.
    """
    spark = market.spark
    root = market.store.root
    archive_path = get_landing_path(market.data_dir, table)
    fs = HadoopFileSystem(spark, root)
    feed_dir = f"{root}/feeds/{table.name}"
    parts_dir = (
        f"{feed_dir}/{HadoopFileSystem(spark, archive_path).stamp(archive_path)}"
    )
    if not fs.exists(parts_dir):
        df = market.landed(table)
        staging_dir = f"{root}/data/draft-{uuid.uuid4().hex}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / _ARCHIVE_PARTS)
        ).parquet(staging_dir)
        fs.move(staging_dir, parts_dir)
    return feed_dir


def run_stream(
    market: Market,
    name: str,
    feed: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Run the stream ``name``, committing the writes of each ``process_batch`` call in one transaction.

    The batch ID is committed atomically with the writes. If Spark replays a batch after a restart,
    it is either skipped or applied to tables that hold no partial writes from the first attempt.
    """
    root = market.store.root
    interval = market.settings.stream_interval

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, root)
        if batch_id > store.snapshot().manifest.batches.get(name, -1):
            with store.change() as txn:
                manifest = txn.manifest
                previous_parts = deepcopy(txn.manifest.parts)
                process_batch(txn, batch)
                modified_tables = {
                    table
                    for table, parts in manifest.parts.items()
                    if parts != previous_parts.get(table)
                }
                manifest.stream_tables[name] = sorted(
                    modified_tables.union(manifest.stream_tables.get(name, ()))
                )
                manifest.batches[name] = batch_id

    generation = market.store.snapshot().manifest.generation
    checkpoint_dir = (
        f"{root}/streams/{name}-{generation}"
        if generation
        else f"{root}/streams/{name}"
    )
    writer = feed.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", checkpoint_dir
    )
    query = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def reset_streams(txn: Transaction) -> None:
    """Drop all stream tables and reset progress, so that each stream reprocesses its full feed on the next run."""
    manifest = txn.manifest
    for table_names in manifest.stream_tables.values():
        for name in table_names:
            txn.drop(Table(name))
    manifest.stream_tables, manifest.batches, manifest.generation = (
        {},
        {},
        manifest.generation + 1,
    )
