"""Join per-key aggregates back to their source rows without hot keys skewing a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per join key.

    By default Spark runs the join in the same stage as the aggregate, where adaptive query execution (AQE)
    can neither measure the aggregate nor split a skewed partition. An explicit shuffle enables both: a small
    aggregate is broadcast, and otherwise a hot key's rows are spread over several tasks.
    """
    return df.join(agg_df.repartition(xxhash64(*key_cols)), list(key_cols), how)
