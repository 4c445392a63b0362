"""Text deliveries of the older exports: which values the store's types take, and typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from ..sources.extracts import SCHEMAS
from .quality import TEXT_LIMITS

# Delivered table -> the typed export whose columns it carries as text.
TYPED_EXPORT = {"flat_products_text": "flat_products", "wide_orders_text": "wide_orders"}

# How a value of each type may be written, spaces around it aside.
FORMS = {
    "decimal": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?",
    "boolean": r"(?i:true|false|t|f|yes|no|y|n|on|off|1|0)",
}
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]


def _typed_columns(table: str) -> dict[str, DataType]:
    return {f.name: f.dataType for f in SCHEMAS[TYPED_EXPORT[table]].fields[1:] if not isinstance(f.dataType, StringType)}


def _value(text: Column, dtype: DataType) -> Column:
    """The text as a value of the type; null where it has none."""
    text = F.trim(text)
    return F.lower(text).isin(*TRUE_WORDS) if dtype.typeName() == "boolean" else text.try_cast(dtype)


def _fault(text: Column, dtype: DataType) -> Column:
    """Why a text does not load: 'malformed', 'out_of_range', or null if it does or is null."""
    form = FORMS[dtype.simpleString().split("(")[0]]
    return (F.when(~F.trim(text).rlike(rf"\A(?:{form})\z"), "malformed")
            .when(text.isNotNull() & _value(text, dtype).isNull(), "out_of_range"))


def _faults(table: str) -> Column:
    """Array of (column_name, value, reason), one for each value of a row that does not load."""
    return F.filter(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), _fault(F.col(name), dtype).alias("reason"))
        for name, dtype in _typed_columns(table).items()]), lambda fault: fault["reason"].isNotNull())


def check_export_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each delivered value that would not load into its type."""
    found = None
    for table, rows in tables.items():
        faults = rows.select(F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("row_id"),
                             F.explode(_faults(table)).alias("fault")).select("table_name", "row_id", "fault.*").distinct()
        found = faults if found is None else found.unionByName(faults)
    return found


def load_text_export(table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows, and the rows that the types refuse, as delivered, with all their ``reasons``."""
    too_long = F.filter(F.array(*[F.when(F.length(name) > limit, F.lit(f"{name}: too_long"))
                                  for name, limit in TEXT_LIMITS[TYPED_EXPORT[table]]]), lambda reason: reason.isNotNull())
    judged = rows.withColumn("reasons", F.concat(
        F.transform(_faults(table), lambda fault: F.concat_ws(": ", fault["column_name"], fault["reason"])), too_long))
    types = _typed_columns(table)
    loaded = judged.where(F.size("reasons") == 0).select(*[
        F.when(F.col(name).isNotNull(), _value(F.col(name), types[name])).alias(name) if name in types else F.col(name)
        for name in rows.columns])
    return loaded, judged.where(F.size("reasons") > 0)
