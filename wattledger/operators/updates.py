"""Column updates driven by a condition or a rule table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.errors import DataQualityError
from wattledger.functions.columns import column
from wattledger.operators.joins import fits_broadcast, lookup_join


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to literals or expressions on rows that match the condition.

    Other rows keep their value, or get null if the column is new.
    """
    updates = {}
    for name, value in values.items():
        existing_col = resolve_column_name(df, name)
        update = F.when(condition, value)
        updates[existing_col or name] = (
            update.otherwise(column(existing_col)) if existing_col else update
        )
    return df.withColumns(updates)


class RuleTable:
    """Rules that set columns by key, using one lookup join instead of one update per rule.

    The constructor runs one small job to reject duplicate keys and check the table's size. If it
    is too large to broadcast, joins are salted by the ``salt`` column when the input has it.
    """

    def __init__(self, table: DataFrame, key: str, salt: str | None = None) -> None:
        duplicate_count_expr = F.count(column(key)) - F.count_distinct(column(key))
        n_duplicates, self._is_small = table.agg(
            duplicate_count_expr, fits_broadcast(table)
        ).first()
        if n_duplicates:
            duplicate_key = (
                table.groupBy(column(key))
                .count()
                .dropna()
                .where("count > 1")
                .first()[0]
            )
            raise DataQualityError(f"more than one rule has {key} {duplicate_key!r}")
        self.table = table
        self.key = key
        self._salt = salt

    def join(
        self, df: DataFrame, lookup_df: DataFrame, on: str | Column, how: str = "left"
    ) -> DataFrame:
        """Join ``lookup_df``, using the rule table's size to decide whether to broadcast it.

        ``lookup_df`` must have at most one narrow row per rule for that size bound to hold.
        """
        salt = self._salt if self._salt in df.columns else None
        return lookup_join(df, lookup_df, on, how, self._is_small, salt)

    def apply(self, df: DataFrame, **derived: Column) -> DataFrame:
        """Update each row with the non-null values of its matching rule. No rows are added.

        ``derived`` columns are computed from the rule alone, and are null for unmatched rows.
        """
        rules = self.table.withColumns(derived)
        temp_names = {
            name: f"_rule_{name}" for name in rules.columns if name != self.key
        }
        projection = {
            name: column(name) for name in df.columns if name.lower() not in derived
        }
        for name, temp_name in temp_names.items():
            if (existing_col := resolve_column_name(df, name)) in projection:
                projection[existing_col] = F.coalesce(
                    column(temp_name), column(existing_col)
                )
            else:
                projection[name] = column(temp_name)
        join_key = resolve_column_name(df, self.key) or self.key
        joined_df = self.join(
            df, rules.withColumnsRenamed(temp_names | {self.key: join_key}), join_key
        )
        return joined_df.select(
            *(expr.alias(name) for name, expr in projection.items())
        )


def apply_rules(df: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Apply a rule table once; see :class:`RuleTable`."""
    return RuleTable(rules, key).apply(df)


def resolve_column_name(df: DataFrame, name: str) -> str | None:
    """Return the column name in ``df`` that matches ``name`` case-insensitively, or None."""
    return next(
        (col_name for col_name in df.columns if col_name.lower() == name.lower()), None
    )
