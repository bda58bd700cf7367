"""Bounded training samples for the classifiers of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS_PER_CLASS = 64


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no classifier learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def sample_per_class(labelled: DataFrame, class_column: str, most: int) -> DataFrame:
    """At most ``most`` ids per class, chosen by a hash of the id.

    ``labelled`` has doc_id and the class column.  Rows without a class or an
    id and those held out are left out.
    """
    chosen = (labelled.where(F.col(class_column).isNotNull() & F.col("doc_id").isNotNull()
                             & ~is_held_out(F.col("doc_id")))
              .select("doc_id", class_column)
              .withColumn("_part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(PARTS_PER_CLASS))))
    # First within parts of a class, so no task ranks all rows of a frequent one.
    for keys in ([class_column, "_part"], [class_column]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")
    return chosen.drop("_part")
