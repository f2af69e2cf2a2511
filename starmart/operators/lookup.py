"""Natural-key to surrogate-key lookups (star joins)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Surrogate key given to a fact row whose dimension lookup misses.
UNKNOWN_KEY = -1


def lookup_key(fact: DataFrame, dim: DataFrame, natural: str, surrogate: str,
               fact_col: str | None = None) -> DataFrame:
    """Left-join ``fact[fact_col]`` to ``dim[natural]`` and add ``surrogate``.

    A NULL or unknown natural key gives -1.  The fact keeps every row, and each
    row appears exactly once because the dimension holds a natural key once.
    Spark broadcasts the dimension if its size allows that.
    """
    fact_col = fact_col or natural
    d = dim.select(F.col(natural).alias("_lk_nat"), F.col(surrogate).alias("_lk_sur"))
    out = fact.join(d, fact[fact_col] == d["_lk_nat"], "left")
    return out.withColumn(surrogate, F.coalesce(F.col("_lk_sur"), F.lit(UNKNOWN_KEY)).cast("bigint")).drop(
        "_lk_nat", "_lk_sur"
    )
