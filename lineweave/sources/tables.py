"""Loading the Parquet tables of a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The six tables of raw line deliveries, one per file family.
LINE_TABLES = ("token_lines", "game_lines", "grid_rows", "card_lines", "almanac_lines", "race_lines")

LINE_SCHEMA = "dataset_id string, line_no bigint, value string, loaded_at timestamp_ntz"

#: Rows of which a task can hold all, with what is made of them, in some hundred megabytes.
ROWS_PER_TASK = 250_000

DICTIONARY_SCHEMAS = {
    "digit_words": "token string, digit int",
    "category_limits": "category string, max_count bigint",
    "map_stages": "stage_no int, header string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw deliveries of one line table: dataset_id, line_no, value, loaded_at."""
    if name not in LINE_TABLES:
        raise ValueError(f"{name} is not a line table")
    return read_table(spark, data_dir, name, LINE_SCHEMA)


def tasks_for(table: DataFrame, per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks ``table`` asks for, by its number of rows."""
    return -(-table.count() // per_task)


def spread(rows: DataFrame, *keys, table: DataFrame | None = None, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deals ``rows`` out by ``keys`` to as many tasks as the size of ``table`` (default: ``rows``) asks for.

    Spark goes by the compressed size of what is shuffled, so a task's share could grow with the
    table, and far more so where rows are cut into pieces afterwards. Small tables are left to Spark.
    """
    tasks = tasks_for(rows if table is None else table, per_task)
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def read_all_line_tables(spark: SparkSession, data_dir: str, tables=LINE_TABLES) -> DataFrame:
    """All line tables as one frame, with a ``source`` column naming the table."""
    frames = [read_line_table(spark, data_dir, t).withColumn("source", F.lit(t)) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("source", "dataset_id", "line_no", "value", "loaded_at")


def read_dictionary_frame(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, DICTIONARY_SCHEMAS[name])


def read_dictionary(spark: SparkSession, data_dir: str, name: str) -> list:
    """Rows of a dictionary, from which patterns and column lists are built.

    Dictionaries are reference data of a handful of rows that don't grow with the input.
    """
    return read_dictionary_frame(spark, data_dir, name).collect()
