"""Places of rows in a total order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songsift.llm.storage import stored


def numbered(df: DataFrame, *order: str | Column, name: str = "place") -> DataFrame:
    """Add the place of each row in ``order``, from 0 without gaps, as a long in ``name``.

    Rows are sorted across partitions and written once, so places stay the same
    however often they are read.  Only the sizes of partitions are summed in one
    task.  Rows that ``order`` doesn't tell apart get neighbouring places.
    """
    ordered = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    # monotonically_increasing_id: the partition above 33 bits, the row within it below
    at = ordered.withColumn("_part", F.shiftright("_at", 33))
    sizes = at.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return at.join(F.broadcast(before), "_part").select(*df.columns, (F.col("_before") + within).alias(name))
