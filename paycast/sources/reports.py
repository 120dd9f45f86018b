"""Report sinks for aggregated results: one CSV part with a header, or JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_single_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one headered CSV part, for report-sized frames.

    The rows are computed in parallel and then moved to one task that writes
    the file (``repartition(1)``, unlike ``coalesce(1)``, keeps the upstream
    work spread out).  Spaces are kept as they are.
    """
    (df.repartition(1).write.mode("overwrite")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_json_rows(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with JSON lines, nulls written out; one part for report-sized frames."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", False).json(path)
