"""Text deliveries: what loads, what does not, and why. All values here are made up for the test."""

from decimal import Decimal

import pytest

from commerce_spark.operators import text_exports as TX
from commerce_spark.sources.extracts import SCHEMAS
from commerce_spark.sources.store import TableStore

CASES = [
    ("price", " +1.2e3 ", None), ("price", "5.", None), ("price", ".5", None), ("price", "0.005", None),
    ("price", "12,50", "malformed"), ("price", "49.90 €", "malformed"), ("price", "1.2.3", "malformed"), ("price", " ", "malformed"),
    ("price", "99999999.994", None), ("price", "99999999.995", "out_of_range"), ("price", "1e400", "out_of_range"),
    ("stock", "007", None), ("stock", "-3", None), ("stock", "3.0", "malformed"), ("stock", "2147483648", "out_of_range"),
    ("stock", "7\n", "malformed"), ("category_id", "9223372036854775808", "out_of_range"),
    ("created_at", "2025-03-01", None), ("created_at", " 2025-03-01 12:00:00.123456", None),
    ("created_at", "2025-02-30", "out_of_range"), ("created_at", "2025-03-01 25:00:00", "out_of_range"),
    ("created_at", "01/03/2025", "malformed"), ("created_at", "2025-03-01 12:00", "malformed"),
    ("active", "Yes", None), ("active", "OFF", None), ("active", "si", "malformed"), ("active", "", "malformed"), ("active", None, None),
]


def _rows(spark):
    schema = SCHEMAS["flat_products_text"]
    return spark.createDataFrame([tuple({"product_id": i, column: value}.get(n) for n in schema.names)
                                  for i, (column, value, _) in enumerate(CASES)], schema)


def test_faults_by_form_and_range(spark):
    found = {r.row_id: r for r in TX.check_export_values({"flat_products_text": _rows(spark)}).collect()}
    assert {i: r.reason for i, r in found.items()} == {i: reason for i, (_, _, reason) in enumerate(CASES) if reason}
    assert all((r.column_name, r.value) == CASES[i][:2] for i, r in found.items())


def test_rows_load_whole_or_not_at_all(spark):
    loaded, rejected = TX.load_text_export("flat_products_text", _rows(spark))
    got = {r.product_id: r for r in loaded.collect()}
    assert set(got) == {i for i, (_, _, reason) in enumerate(CASES) if not reason}
    assert [got[i].price for i in range(4)] == [Decimal("1200.00"), Decimal("5.00"), Decimal("0.50"), Decimal("0.01")]
    by_value = {CASES[i][1]: r for i, r in got.items()}
    assert by_value["Yes"].active is True and by_value["OFF"].active is False and by_value[None].active is None
    assert [f.dataType for f in loaded.schema] == [f.dataType for f in SCHEMAS["flat_products"]]
    assert all(r.reasons for r in rejected.collect())
