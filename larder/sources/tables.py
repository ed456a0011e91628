"""Writing and reading named tables, and exporting them as comma-separated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ids import number_rows


class Warehouse:
    """A folder of named Parquet tables. Writing a name replaces its earlier version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` (replacing it) and return the stored table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def register_views(self, names, prefix: str = "off_") -> None:
        """Expose stored tables to ad hoc ``spark.sql`` as temporary views ``off_<name>``."""
        for name in names:
            self.read(name).createOrReplaceTempView(f"{prefix}{name}")


CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, order_by: list[Column] | None = None,
               partition_by: list[str] | None = None) -> None:
    """Write comma-separated text with a header line per file, replacing ``path``.

    NULL is written as nothing and an empty string as two double quotes; values with a
    comma, quote or line break are quoted with inner quotes doubled. With ``order_by`` the
    rows are range-partitioned and sorted, so the part files in name order hold the rows
    in order.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def export_in_id_order(table: DataFrame, path: str) -> DataFrame:
    """Export a curated table in id order and return (line_number, id) of every data line.

    The rows are numbered once in id order and stored; the export is sorted by that
    numbering, so part file k holds lines after those of part file k-1.
    """
    numbered = number_rows(table, ["`id`"], "line_number")
    export_csv(numbered.orderBy("line_number").select(*table.columns), path)
    return numbered.select("line_number", "id")
