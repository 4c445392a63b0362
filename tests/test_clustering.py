"""The clustered layout lets filters on each of its columns skip most files."""

from datetime import datetime

import pyarrow.dataset as ds
import pytest

from commerce_spark.plans.layout import clustered_product_layout
from commerce_spark.sources.store import TableStore


@pytest.fixture(scope="module")
def row_groups(spark, small_dir):
    """Minima and maxima of each row group of products laid out in 64 files."""
    rows = clustered_product_layout(spark, small_dir.replace("sf0.001", "sf0.01"), files=64)
    path = TableStore(spark, small_dir.replace("sf0.001", "sf0.01")).latest_path("products_clustered").removeprefix("file:")
    found = [g.statistics for f in ds.dataset(path).get_fragments() for g in f.row_groups]
    assert len(found) > 40 and rows.count() == 1500
    return found


@pytest.mark.parametrize("column, low, high", [("price", 100, 130), ("category_id", 2, 2), ("created_at", datetime(2025, 1, 1), datetime(2025, 1, 20))])
def test_filters_skip_most_row_groups(row_groups, column, low, high):
    read = [g for g in row_groups if column in g and g[column]["min"] <= high and g[column]["max"] >= low]
    assert 0 < len(read) < len(row_groups) / 2
