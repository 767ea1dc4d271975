"""Table constraints, checked as a query so that one invalid row does not fail a whole load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from concilio.operators.lookup import join_lookup


@dataclass(frozen=True)
class Constraints:
    """NOT NULL and maximum-length constraints, plus an optional single-column UNIQUE constraint."""

    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    unique: str | None = None

    def check(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``violations``, such as 'name_null', 'name_too_long' or 'email_duplicate'; empty for a valid row.

        Equivalent to inserting the rows one at a time, sorted by ``order_by``, into a table holding ``existing_df``:
        only accepted rows count toward the unique constraint. Nulls are never considered duplicates.
        """
        checks = [f"IF({name} IS NULL, '{name}_null', NULL)" for name in self.not_null]
        checks += [
            f"IF(length({name}) > {limit}, '{name}_too_long', NULL)"
            for name, limit in self.max_length.items()
        ]
        checked_df = df.selectExpr(
            "*",
            f"array_compact(CAST(array({', '.join(checks)}) AS array<string>)) AS violations",
        )
        if self.unique is None:
            return checked_df
        sort_key = f"struct({', '.join(order_by)})"
        valid_keys_df = checked_df.filter("size(violations) = 0").selectExpr(
            self.unique, f"{sort_key} AS _place"
        )
        if existing_df is not None:
            valid_keys_df = valid_keys_df.unionByName(
                existing_df.select(self.unique), allowMissingColumns=True
            )
        first_seen_df = (
            valid_keys_df.filter(f"{self.unique} IS NOT NULL")
            .groupBy(self.unique)
            .agg(expr("min(_place) AS _first"), expr("max(_place IS NULL) AS _stored"))
        )
        flag_duplicate_sql = f"array_append(violations, '{self.unique}_duplicate')"
        return join_lookup(checked_df, first_seen_df, [self.unique]).selectExpr(
            *df.columns,
            f"IF(_stored OR _first < {sort_key}, {flag_duplicate_sql}, violations) AS violations",
        )
