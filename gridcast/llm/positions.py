"""Global row numbering without shuffling all rows into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.frames import partition_count
from gridcast.sources.storage import materialize

# monotonically_increasing_id() stores the partition id above this many bits of row number.
_ROW_BITS = 33


def with_global_row_number(df: DataFrame, name: str, *order_by: str) -> DataFrame:
    """Add a 0-based global row number ordered by ``order_by``; ties get consecutive numbers.

    Rows are numbered within range partitions and materialized, so executor loss cannot change the
    numbering. Only one count per partition is collected. ``df`` is read twice, so it should already
    be materialized.
    """
    num_partitions = partition_count(df.sparkSession)
    ordered = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    numbered = materialize(
        ordered.withColumn(name, F.monotonically_increasing_id()), "positions"
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    shifts = ", ".join(
        f"{offset - (index << _ROW_BITS)}L" for index, offset in enumerate(offsets)
    )
    return numbered.withColumn(
        name, F.col(name) + F.expr(f"array({shifts})")[partition_id]
    )
