"""Helpers that keep Spark's generated code fast for wide projections."""

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def codegen_barrier(expr: Column) -> Column:
    """Return ``expr`` with its value unchanged, excluding its projection from whole-stage codegen.

    Spark fuses adjacent operators into one method, and the JVM does not JIT-compile methods over
    8,000 bytes. A projection containing a higher-order function is not fused, and is split into
    small methods regardless of its width. ``expr`` itself is interpreted, so choose an expression
    that is cheap or rarely evaluated.
    """
    return transform(array(expr), lambda x: x)[0]
