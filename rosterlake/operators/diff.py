"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from rosterlake.functions.rules import first_match, matching_condition_names


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per inserted, deleted or updated key. Key and value comparisons are null-safe.

    The output has the key, ``change_type``, ``changed_columns`` (sorted; empty unless updated) and the compared
    values from both sides as the structs ``old`` and ``new``.
    """
    before = old_df.select(
        col(key).alias("_old_key"), struct(*compare_cols).alias("old")
    )
    after = new_df.select(
        col(key).alias("_new_key"), struct(*compare_cols).alias("new")
    )
    old_row, new_row = col("old"), col("new")
    is_matched = old_row.isNotNull() & new_row.isNotNull()
    change_conditions = {
        name: is_matched & ~old_row[name].eqNullSafe(new_row[name])
        for name in sorted(compare_cols)
    }
    return (
        before.join(after, col("_old_key").eqNullSafe(col("_new_key")), "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select(
            coalesce("_old_key", "_new_key").alias(key),
            first_match(
                [(old_row.isNull(), "insert"), (new_row.isNull(), "delete")], "update"
            ).alias("change_type"),
            matching_condition_names(change_conditions).alias("changed_columns"),
            old_row,
            new_row,
        )
    )
