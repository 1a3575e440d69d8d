"""Shared steps of the jobs: current lines of one line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineweave.sources.deliveries import LINE_KEY, current_lines
from lineweave.sources.store import materialize
from lineweave.sources.tables import ROWS_PER_TASK, read_line_table, spread


def current_lines_of(spark: SparkSession, data_dir: str, table: str, staged: bool = False,
                     per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Current lines of one line table: dataset_id, line_no, value, loaded_at.

    With ``staged=True`` they are written once to the scratch area and read back,
    for jobs that read them on many branches: deliveries are then resolved (one
    shuffle of the raw table) once per job instead of once per branch. A task gets about
    ``per_task`` deliveries; jobs that cut lines into many pieces ask for fewer.
    """
    raw = spread(read_line_table(spark, data_dir, table), *LINE_KEY, per_task=per_task)
    lines = current_lines(raw).drop("deliveries")
    return materialize(lines, f"{table}-current") if staged else lines
