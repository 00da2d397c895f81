"""Keep the optimiser from computing a costly expression more than once."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression so that downstream filters read its result instead of inlining it.

    Spark pushes filters below projections by copying their expressions, but not below generators.
    Like any generator, this must be a top-level expression in a ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))
