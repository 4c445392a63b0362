"""Tables kept in ranges of a key, so that a change writes only the ranges that hold changed rows.

Each range is a folder of its own. A version of the tables is a small list of such folders, and a change
writes new folders for the ranges it touches and then a new list, which names the old folders of all
others. As one list covers all tables of a change, readers see the change in all of them or in none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .extracts import SCHEMAS, extract_path, read_extract
from .store import TableStore, child_folders, new_stamp

#: The key each table is laid out by. Tables that change together share it: an order and its lines, a customer
#: and what belongs to them.
KEYS = {"customers": "customer_id", "addresses": "customer_id", "reviews": "customer_id", "shop_orders": "order_id",
        "order_items": "order_id", "products": "product_id", "product_attributes": "product_id"}
#: A range spans at least so many keys, and more if a table would else have more than so many ranges.
LEAST_KEYS, MOST_RANGES = 10_000, 10_000
_LIST = "table_name string, width bigint, key_range bigint, path string"


class Ranges(NamedTuple):
    """Where a table lies: folders by range number, each of ``width`` keys."""

    width: int
    paths: dict[int, str]


class RangedTables:
    """One version of some tables. Changing it gives another version and leaves this one as it is."""

    def __init__(self, store: TableStore, tables: dict[str, Ranges]):
        self.store, self.tables = store, tables

    @classmethod
    def of_extracts(cls, spark: SparkSession, data_dir: str, *names: str, least_keys: int = LEAST_KEYS) -> "RangedTables":
        """The extracts laid out in ranges. They are written once, and again only after an extract has changed."""
        out = cls(TableStore(spark, data_dir), {})
        for name in names:
            listed = f"ranges_of/{least_keys}/{name}"
            if not out.store.is_current(listed, extract_path(data_dir, name)):
                rows, key = read_extract(spark, data_dir, name), KEYS[name]
                width = max(least_keys, rows.select(F.coalesce(F.max(key), F.lit(0))).first()[0] // MOST_RANGES + 1)
                cls(out.store, {name: Ranges(width, out._write(name, rows, width))}).publish(listed)
            out.tables |= cls.stored(out.store, listed).tables
        return out

    @classmethod
    def stored(cls, store: TableStore, version: str = "live") -> "RangedTables":
        """The newest version published under a name."""
        tables: dict[str, Ranges] = {}
        for name, width, number, path in store.read(version).collect():  # one row a range
            ranges = tables.setdefault(name, Ranges(width, {}))
            if path:
                ranges.paths[number] = path
        return cls(store, tables)

    def publish(self, version: str = "live") -> None:
        rows = [(name, r.width, number, path) for name, r in self.tables.items() for number, path in (*r.paths.items(), (None, None))]
        self.store.publish(self.store.spark.createDataFrame(rows, _LIST).coalesce(1), version)

    def read(self, name: str, numbers: Iterable[int] | None = None) -> DataFrame:
        """A table, or just some of its ranges."""
        paths = self.tables[name].paths
        wanted = [paths[n] for n in (paths if numbers is None else numbers)]
        spark = self.store.spark
        return spark.read.schema(SCHEMAS[name]).parquet(*wanted) if wanted else spark.createDataFrame([], SCHEMAS[name])

    def change(self, edits: dict[str, tuple[DataFrame, Callable[[DataFrame], DataFrame]]], version: str = "live") -> "RangedTables":
        """Publish and return the version after some edits.

        An edit has the rows of its table that it concerns (only their keys are read), and a function from
        a table to the changed table. It gets whole ranges, so it must leave all other rows as they are."""
        tables = dict(self.tables)
        for name, (concerned, edit) in edits.items():
            width, paths = self.tables[name]
            touched = [r[0] for r in concerned.select(_number(name, width)).distinct().collect()]
            if touched:
                written = self._write(name, edit(self.read(name, touched)), width)
                tables[name] = Ranges(width, {n: p for n, p in paths.items() if n not in touched} | written)
        changed = RangedTables(self.store, tables)
        changed.publish(version)
        return changed

    def without(self, doomed: dict[str, tuple[DataFrame, str]], version: str = "live") -> "RangedTables":
        """Publish and return the version without the rows whose column has one of the given values. ``doomed``
        maps a table to those values (a DataFrame with that column) and the column's name."""
        edits = {}
        for name, (values, column) in doomed.items():
            gone = values.select(column).distinct().checkpoint()
            edits[name] = (self.read(name).join(gone, column, "left_semi"),
                           lambda rows, gone=gone, column=column: rows.join(gone, column, "left_anti").select(*rows.columns))
        return self.change(edits, version)

    def _write(self, name: str, rows: DataFrame, width: int) -> dict[int, str]:
        folder = f"{self.store.path(f'ranges/{name}')}/{new_stamp()}"
        rows.withColumn("key_range", _number(name, width)).repartition("key_range") \
            .write.partitionBy("key_range").parquet(folder)
        return {int(child.split("=")[1]): f"{folder}/{child}" for child in child_folders(self.store.spark, folder, "key_range=")}


def _number(name: str, width: int) -> Column:
    """The range of a row; rows without a key share one."""
    return F.coalesce(F.floor(F.col(KEYS[name]) / width), F.lit(-1)).cast("bigint").alias("key_range")
