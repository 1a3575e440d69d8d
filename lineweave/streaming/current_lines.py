"""Current lines maintained continuously from streams of line deliveries.

Each micro-batch is merged into a table keyed by line that keeps the latest delivery, so the
stream itself has no state, rows that arrive weeks late still count, and a batch that is
repeated after a stop changes nothing. Progress lies in a checkpoint. A file that has changed
since it was read wouldn't be read again from there, so then the stream starts afresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.session import input_id, table_location
from lineweave.sources.keyed import KeyedTable
from lineweave.sources.merge import delivered, line_table
from lineweave.sources.store import materialize, replace_table, try_read
from lineweave.sources.tables import LINE_SCHEMA, LINE_TABLES, read_line_table


def line_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one line table: its Parquet file, or the files of its folder."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]")


def input_files(spark: SparkSession, data_dir: str, tables) -> DataFrame:
    """Size and time of change of every file of the tables."""
    files = [read_line_table(spark, data_dir, table).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").cast("long").alias("changed")).distinct() for table in tables]
    return reduce(DataFrame.unionByName, files)


def consume(path: str, spark: SparkSession, data_dir: str, tables, start) -> None:
    """Run ``start(checkpoint)`` to its end, from progress saved in ``path`` unless a known file has changed.

    The files that were read are kept as a table there, with the number of the fresh start they belong to.
    """
    files, known, run = materialize(input_files(spark, data_dir, tables), "files"), try_read(spark, f"{path}/files"), 0
    if known is not None:
        rewritten = files.join(known.select("file", F.struct("size", "changed").alias("then")), "file").where(
            F.struct("size", "changed") != F.col("then"))
        run = known.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0] + (0 if rewritten.isEmpty() else 1)
    start(f"{path}/progress/{run}").awaitTermination()
    replace_table(files.withColumn("run", F.lit(run)), f"{path}/files")


def start_current_lines(streams: dict, store: KeyedTable, checkpoint: str, trigger: dict | None = None):
    """Start the query over ``streams`` (source name -> streaming DataFrame of deliveries)."""
    frames = [df.withColumn("source", F.lit(name)) for name, df in streams.items()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    writer = (delivered(union).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: store.upsert(batch)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume everything available in the six tables, then return the current lines."""
    path = f"{table_location(spark, 'stream_current_lines')}/{input_id(data_dir)}"
    store = line_table(spark, path)
    streams = {t: line_stream(spark, data_dir, t) for t in LINE_TABLES}
    consume(path, spark, data_dir, LINE_TABLES, lambda progress: start_current_lines(streams, store, progress))
    return store.table()
