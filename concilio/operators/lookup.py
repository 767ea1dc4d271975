"""Join a lookup table to a large table whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from concilio.functions.text import quoted
from concilio.settings import HOT_KEY_ROWS
from concilio.workspace import Checkpoint, checkpoint

# Keys outside the 1,000 most frequent each account for under 0.1% of the rows, so they are joined unsalted.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_SPLIT = 1000


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys``, preserving the column order of ``left_df``. With ``null_safe``, null keys match each other."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), expr(condition), how
    ).drop(*aliases.values())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Checkpoint,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``df`` (left, inner, semi or anti). The join keys must have the same types on both sides.

    The lookup is checkpointed first to measure its size. A small one is broadcast, so ``df`` is not shuffled.
    Otherwise each hot key of ``df``, including null, is salted across several tasks and its lookup rows are replicated.
    Hot keys are detected by sampling ``df``, or ``sample_from``, a table with the same keys that is cheaper to scan.
    """
    lookup = checkpoint(lookup)
    if lookup.is_small:
        return equi_join(df, lookup.hint(), keys, how, null_safe)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hot_keys_df = broadcast(
        _estimate_hot_keys(df if sample_from is None else sample_from, key_hash)
    )

    def add_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = side_df.join(hot_keys_df, expr(f"{key_hash} = _hash"), "left")
        return joined_df.selectExpr(
            *map(quoted, side_df.columns), f"{salt_sql} AS _salt"
        )

    # Salting by partition ID distributes even identical rows and is deterministic across task retries.
    salted_df = add_salt(df, "spark_partition_id() % coalesce(_splits, 1)")
    replicated_df = add_salt(
        lookup.frame, "explode(sequence(0, coalesce(_splits, 1) - 1))"
    )
    return equi_join(salted_df, replicated_df, [*keys, "_salt"], how, null_safe).drop(
        "_salt"
    )


def _estimate_hot_keys(df: DataFrame, key_hash: str) -> DataFrame:
    """Estimate from a sample how many salt buckets each hot key needs. A wrong estimate only affects performance."""
    rows_per_split = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SPLIT / rows_per_split)
    return checkpoint(
        df.selectExpr(f"{key_hash} AS _hash")
        .sample(fraction, seed=0)
        .groupBy("_hash")
        .agg(expr(f"int(ceil(count(*) / {fraction * rows_per_split})) AS _splits"))
        .filter("_splits > 1")
        .orderBy(desc("_splits"))
        .limit(_MAX_HOT_KEYS)
    ).frame
