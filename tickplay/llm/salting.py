"""Salted join for attaching group-level attributes to rows when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.llm.ordering import get_slice_count
from tickplay.session import materialize

_ROWS_PER_SALT = 100


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Left join `df` to `lookup`, salting hot keys. `lookup` must be unique on `keys`.

    `key_counts` holds `keys` and a `rows` count for each potentially hot key. The most frequent
    keys are salted, as are rows with a null key, which never match. At most `get_slice_count` keys
    are selected, so the list can be broadcast, and any other key is either rare or has under a
    quarter of the rows of an average partition. `key_counts` never affects the result.
    """
    spark = df.sparkSession
    keys, num_slices = list(keys), get_slice_count(spark)
    num_salts = F.least(F.ceil(F.col("rows") / _ROWS_PER_SALT), F.lit(num_slices)).cast(
        "int"
    )
    candidates = key_counts.filter(F.col("rows") > _ROWS_PER_SALT).orderBy(
        F.desc("rows"), *keys
    )
    hot_key_table = (
        candidates.limit(num_slices).select(*keys, num_salts.alias("salts")).toArrow()
    )
    hot_keys = F.broadcast(spark.createDataFrame(hot_key_table))

    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))
    replicated = (
        lookup.join(hot_keys, keys, "left").withColumn("salt", all_salts).drop("salts")
    )
    has_null_key = F.array_contains(F.array(*(F.isnull(name) for name in keys)), True)
    salt_count = F.when(has_null_key, num_slices).otherwise(F.col("salts"))
    row_salt = F.when(salt_count.isNull(), 0).otherwise(
        F.pmod(F.hash(*df.columns), salt_count)
    )
    salted = df.join(hot_keys, keys, "left").withColumn("salt", row_salt).drop("salts")
    return salted.join(materialize(replicated, "salted"), [*keys, "salt"], "left").drop(
        "salt"
    )
