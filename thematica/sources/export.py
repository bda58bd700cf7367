"""Writers for the files downstream tools read: quoted CSV and plain text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_quoted_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Every field quoted, embedded quotes doubled, spaces at either end kept, one folder of part files.

    Array and struct columns are rendered as JSON text first.
    """
    out = df.select(*[
        F.to_json(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() in ("array", "struct", "map") else F.col(f.name)
        for f in df.schema.fields])
    (out.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def write_lines(df: DataFrame, column: str, path: str, order_by: list[str] | None = None,
                single_file: bool = True) -> None:
    """Write one text line per row.  Ordered output is written as one file
    (a catalog is small and fixed in size); otherwise one file per partition."""
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def quoted_record(fields: Column) -> Column:
    """The CSV record of an array of texts, every cell quoted."""
    return F.array_join(F.transform(fields, lambda f: F.concat(
        F.lit('"'), F.replace(F.coalesce(f, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))), ",")
