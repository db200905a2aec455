"""Joins that handle skewed keys on either side.

Adaptive query execution (AQE) splits skewed partitions automatically, with two limitations. It
cannot split the right side of a left join, and it measures compressed bytes, so it misses skew
caused by many identical rows. Where either can occur, hot keys are detected up front and salted.

No join here forces a broadcast: Spark chooses one when it measures a side to be small enough.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
)

from stallworks.operators.sizes import (
    fits_broadcast,
    is_small,
    find_large_groups,
    get_shuffle_partitions,
)
from stallworks.scratch import materialize
from stallworks.session import run_concurrently

# Any key outside this many most frequent keys holds less than 0.1% of the rows.
MAX_SALTED_KEYS = 1000
SALTS_PER_TASK = 4

_MAX_COALESCE_PARTITIONS = 2**31 - 1


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup_df` that was grouped by the join key."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(_force_shuffle(lookup_df), join_keys, how)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join like `lookup_join`, salting hot keys for a `df` that may have many identical rows.

    If `df` is expensive to compute, pass the upstream table of its keys as `keys_from`.
    """
    (hot_keys,) = _find_hot_keys(df if keys_from is None else keys_from, key)
    return _salted_left_join(df, lookup_df, key, hot_keys, {})


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *extra_keys: str,
    keys_from: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join, salting each `key` value that is hot on either side to spread it across tasks.

    If the sides are expensive to compute, pass the upstream tables of their keys as `keys_from`.
    """
    (hot_left,), (hot_right,) = (
        _find_hot_keys(side, key) for side in keys_from or (left, right)
    )
    hot_left = _drop_null_key(hot_left)
    hot_right = _drop_null_key(hot_right)
    if not hot_left and not hot_right:
        return left.join(right, [key, *extra_keys])
    left, right = _add_salt(left.dropna(subset=key), right, key, hot_left, hot_right)
    return left.join(right, [key, *extra_keys, "_salt"]).drop("_salt")


def join_dimensions(df: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Left join dimensions passed as `join_key=table`. Keys should be unique but need not be."""
    sides = [
        (df, *dimensions),
        *((dimension, key) for key, dimension in dimensions.items()),
    ]
    fact_hot_keys, *dim_hot_keys = run_concurrently(
        df.sparkSession, lambda side: _find_hot_keys(*side), sides
    )
    for key, hot_left, (hot_right,) in zip(dimensions, fact_hot_keys, dim_hot_keys):
        df = _salted_left_join(df, dimensions[key], key, hot_left, hot_right)
    return df


def inner_join_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Join a single dimension like `join_dimensions`, keeping only matched rows."""
    flagged_df = dimension.withColumn("_partner", lit(True))
    return join_dimensions(df, **{key: flagged_df}).where("_partner").drop("_partner")


def filter_to_referenced_keys(
    df: DataFrame, referencing_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of `df` whose key appears in `referencing_df` (a semi join).

    When `referencing_df` is small, Spark broadcasts its keys to the scan of `df`. A left join from
    `referencing_df` to the result then avoids shuffling all of `df`. If there are too many keys to
    broadcast, the hot keys of `df` are salted.
    """
    keys_df = referencing_df.select(key).distinct()
    if is_small(df) or fits_broadcast(keys_df := materialize(keys_df)):
        return _force_shuffle(lookup_join(df, keys_df, key, "left_semi"))
    flagged_df = salted_lookup_join(df, keys_df.withColumn("_referred", lit(True)), key)
    return _force_shuffle(flagged_df.where("_referred").drop("_referred"))


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether any value of `key` is estimated to have too many rows for one task."""
    (hot_keys,) = _find_hot_keys(df, key)
    return bool(hot_keys)


def _force_shuffle(df: DataFrame) -> DataFrame:
    """Force Spark to shuffle a join input even if it is already partitioned by the join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. The coalesce
    merges no partitions, but makes Spark discard the known partitioning. Unlike `repartition`,
    it costs nothing when the input is broadcast.
    """
    return df.coalesce(_MAX_COALESCE_PARTITIONS)


def _find_hot_keys(df: DataFrame, *keys: str) -> list[dict[str | None, float]]:
    """Estimate row counts of each key column's hottest values, including null, in one scan."""
    hot_keys = [{} for _ in keys]
    if not is_small(df):
        key_index = explode(lit(list(range(len(keys))))).alias("_which")
        masked_keys = (
            when(col("_which") == i, col(key)).alias(key) for i, key in enumerate(keys)
        )
        values_df = df.select(key_index, *keys).select("_which", *masked_keys)
        large_groups = find_large_groups(values_df, values_df.columns).orderBy(
            desc("estimated_rows")
        )
        for index, *key_values, estimated_rows in large_groups.take(
            MAX_SALTED_KEYS * len(keys)
        ):
            hot_keys[index][key_values[index]] = estimated_rows
    return hot_keys


def _salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: Mapping[str | None, float],
    hot_right: Mapping[str | None, float],
) -> DataFrame:
    columns = [*left.columns, *(column for column in right.columns if column != key)]
    hot_right = _drop_null_key(hot_right)
    if not hot_left and not hot_right:
        return left.join(right, key, "left").select(*columns)

    left, right = _add_salt(
        left, right.withColumn("_matched", lit(True)), key, hot_left, hot_right
    )
    # A key that is hot on the right always has a match, so its unmatched replicas can be dropped.
    joined_df = left.join(right, [key, "_salt"], "left")
    return joined_df.where(~_is_hot_key(key, hot_right) | col("_matched")).select(
        *columns
    )


def _add_salt(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: Mapping[str | None, float],
    hot_right: Mapping[str, float],
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows across its salts and replicate the other side to each salt."""
    hot_keys = {**hot_left, **hot_right}
    salts_per_row = (
        SALTS_PER_TASK
        * get_shuffle_partitions(left.sparkSession)
        / sum(hot_keys.values())
    )
    num_salts = _map_key_to_value(
        key,
        {value: math.ceil(count * salts_per_row) for value, count in hot_keys.items()},
        1,
    )
    # Salting by input partition spreads identical rows, and a retried task picks the same salts.
    one_salt = array(spark_partition_id() % num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    is_hot_right = _is_hot_key(key, hot_right)
    right = right.where(col(key).isNotNull())
    return (
        left.withColumn(
            "_salt", explode(when(is_hot_right, all_salts).otherwise(one_salt))
        ),
        right.withColumn(
            "_salt", explode(when(is_hot_right, one_salt).otherwise(all_salts))
        ),
    )


def _drop_null_key(hot_keys: Mapping[str | None, float]) -> dict[str, float]:
    return {value: count for value, count in hot_keys.items() if value is not None}


def _is_hot_key(key: str, hot_keys: Mapping[str, float]) -> Column:
    return col(key).isNotNull() & col(key).isin(list(hot_keys))


def _map_key_to_value(
    key: str, mapping: Mapping[str | None, int], default: int
) -> Column:
    non_null_mapping = {k: v for k, v in mapping.items() if k is not None}
    case_expr = when(col(key).isNull(), mapping.get(None, default))
    if non_null_mapping:
        map_expr = map_from_arrays(
            lit(list(non_null_mapping)), lit(list(non_null_mapping.values()))
        )
        case_expr = case_expr.when(
            col(key).isin(list(non_null_mapping)), map_expr[col(key)]
        )
    return case_expr.otherwise(default)
