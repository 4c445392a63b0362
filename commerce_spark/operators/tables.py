"""General table operations the store's jobs are built from: first row per key,
surrogate keys, defaults and generated columns, schema changes, and inserts,
updates and deletes expressed as new DataFrames (nothing is changed in place)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import dense_ids


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first whole row of each key in ``order`` (``DISTINCT ON``).

    Runs as an aggregate of ``min`` over a struct that leads with the sort values, so
    it combines map-side and a key holding a large share of the rows never lands in
    one window partition. ``order`` columns must be ascending expressions; wrap a
    value in ``-`` or a flag to sort the other way."""
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]))


def assign_keys(df: DataFrame, order: list[str], key: str, start: int = 0) -> DataFrame:
    """Dense surrogate ids start+1, start+2, ... in ``order`` (unique per row), as a
    sequence would hand them out after its current value ``start``."""
    numbered = dense_ids(df, order, "_n")
    return numbered.withColumn(key, (F.col("_n") + F.lit(start)).cast("bigint")).drop("_n")


def next_key_after(table: DataFrame, key: str) -> int:
    """The current maximum of a key column (0 for an empty table): one scalar."""
    return int(table.select(F.coalesce(F.max(key), F.lit(0))).first()[0])


def apply_defaults(df: DataFrame, target_columns: list[str], defaults: Mapping[str, Column],
                   types: Mapping[str, str] | None = None) -> DataFrame:
    """Fill the columns a caller omitted: a default where one is declared, else null.
    A column that is present keeps its values, explicit nulls included."""
    types = types or {}
    out = df
    for name in target_columns:
        if name not in df.columns:
            value = defaults.get(name, F.lit(None))
            out = out.withColumn(name, value.cast(types[name]) if name in types else value)
    return out.select(*target_columns)


def add_column(df: DataFrame, name: str, dtype: str, default: Column | None = None,
               if_not_exists: bool = True) -> DataFrame:
    """Add a column backfilled with ``default`` (null when none)."""
    if name in df.columns:
        if if_not_exists:
            return df
        raise ValueError(f"column {name} already exists")
    return df.withColumn(name, (default if default is not None else F.lit(None)).cast(dtype))


def alter_column_type(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Change a column's type; a value that does not convert fails the job (ANSI cast)."""
    return df.withColumn(name, F.col(name).cast(dtype))


def insert_returning(table: DataFrame, rows: DataFrame, key: str, order: list[str],
                     defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """New rows completed with defaults and given ids after the table's current
    maximum key, returned as they would be stored (the caller appends them)."""
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    start = next_key_after(table, key)
    keyed = assign_keys(rows, order, key, start)
    return apply_defaults(keyed, table.columns, defaults or {}, types)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where the predicate is true (null counts as false); every
    assignment reads the old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c)
                       if c in assignments else F.col(c) for c in df.columns])


def update_through_view(table: DataFrame, view_columns: list[str], key: str, predicate: Column,
                        assignments: Mapping[str, Column]) -> DataFrame:
    """Apply edits made on a one-to-one projection of a table back to the table. Only
    the view's columns may be assigned, and the view must carry the table's key."""
    if key not in view_columns:
        raise ValueError("a view without the key does not map rows back to the table")
    outside = set(assignments) - set(view_columns)
    if outside:
        raise ValueError(f"columns {sorted(outside)} are not in the view")
    return update_where(table, predicate, assignments)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows left after removing those where the predicate is true (null keeps the row)."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def cascade_delete(parents: DataFrame, key: str, doomed: DataFrame,
                   children: Mapping[str, tuple[DataFrame, str]]) -> dict[str, DataFrame]:
    """Delete the parents whose ``key`` is in ``doomed`` and every child row pointing
    at them. ``children`` maps a name to (child table, its foreign key column)."""
    gone = doomed.select(F.col(key).alias("_k")).distinct()
    out = {"parents": parents.join(gone, F.col(key) == F.col("_k"), "left_anti")}
    for name, (child, fk) in children.items():
        out[name] = child.join(gone, F.col(fk) == F.col("_k"), "left_anti")
    return out


def restrict_delete(parents: DataFrame, key: str, doomed: DataFrame,
                    blockers: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Judge deletes of parents that blocking children may still reference: one row per
    doomed key with ``deleted`` and the first blocking table as ``reason``."""
    judged = doomed.select(key).distinct().join(parents.select(key), key, "left_semi")
    reason = F.lit(None).cast("string")
    for name, (child, fk) in reversed(list(blockers.items())):
        refs = child.select(F.col(fk).alias(key)).distinct().withColumn(f"_ref_{name}", F.lit(True))
        judged = judged.join(refs, key, "left")
        reason = F.when(F.col(f"_ref_{name}").isNotNull(), F.lit(f"referenced_by_{name}")).otherwise(reason)
    return judged.select(key, reason.isNull().alias("deleted"), reason.alias("reason"))
