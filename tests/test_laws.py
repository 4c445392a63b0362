"""Laws of the jobs that write or reshape data: nothing lost or invented, reruns
change nothing, and rewritten layouts answer filters like the extracts."""
from commerce_spark.operators import migration as MG
from commerce_spark.operators import orders as O
from commerce_spark.plans.migration import MigrationSteps
from commerce_spark.sources.extracts import Extracts
from commerce_spark.sources.ranged import RangedTables
from commerce_spark.sources.store import TableStore

from .helpers import job, row_set


def test_migration_reconciles(spark, odd_dir):
    steps = MigrationSteps(spark, odd_dir)
    rec = steps.reconciliation.first()
    assert rec.source_orders == rec.migrated_orders + rec.rejected_orders
    rejected_slots_of_rejected = MG.slots(steps.wide.join(steps.rejected_orders, "order_id",
                                                          "left_semi")).count()
    assert rec.source_slots == rec.migrated_lines + rec.rejected_slots + rejected_slots_of_rejected
    cats = [r.category_id for r in steps.categories.orderBy("name").collect()]
    assert cats == list(range(1, len(cats) + 1))
    ids = [r.address_id for r in steps.addresses.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    lines = steps.lines
    assert lines.count() == lines.select("item_id").distinct().count()
    assert lines.select("order_id", "slot").distinct().count() == lines.count()
    counts = {r.table_name: r.row_count for r in job("migrate_wide_orders")(spark, odd_dir).collect()}
    assert counts["orders"] == rec.migrated_orders and counts["order_items"] == rec.migrated_lines


def test_cascade_and_purge_leave_no_orphans(spark, odd_dir):
    report = {r.table_name: r for r in job("cascade_delete_orders")(spark, odd_dir).collect()}
    store = RangedTables.stored(TableStore(spark, odd_dir))
    orders, lines = store.read("shop_orders"), store.read("order_items")
    assert lines.join(orders, "order_id", "left_anti").count() == \
        Extracts(spark, odd_dir).order_items.join(Extracts(spark, odd_dir).shop_orders,
                                                   "order_id", "left_anti").count()
    assert report["shop_orders"].remaining == orders.count()
    purge = {r.table_name: r for r in job("purge_customers")(spark, odd_dir).collect()}
    assert purge["customers"].removed >= 1
    store = RangedTables.stored(TableStore(spark, odd_dir))
    customers = store.read("customers")
    for child in ("addresses", "shop_orders", "reviews"):
        gone = store.read(child).join(customers, "customer_id", "left_anti")
        original = Extracts(spark, odd_dir).table(child).join(
            Extracts(spark, odd_dir).customers, "customer_id", "left_anti")
        assert gone.count() == original.count()


def test_refresh_publishes_the_live_result(spark, small_dir):
    stored = job("refresh_best_sellers")(spark, small_dir).drop("refreshed_as_of")
    live = job("recent_best_sellers")(spark, small_dir)
    assert row_set(stored.collect()) == row_set(live.collect())


def test_random_sample_is_repeatable_and_eligible(spark, small_dir):
    eligible = job("orders_by_item_count")(spark, small_dir)
    pick = O.random_order_sample(eligible, 5, 42)
    again = O.random_order_sample(eligible, 5, 42)
    other = O.random_order_sample(eligible, 5, 7)
    rows = row_set(pick.collect())
    assert rows == row_set(again.collect())
    assert len(rows) == min(5, eligible.count())
    assert set(rows) <= set(row_set(eligible.collect()))
    assert rows != row_set(other.collect()) or eligible.count() <= 5


def test_approximate_redundancy_is_within_five_percent(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        exact = job("redundancy_profile")(spark, d).first()
        approx = job("redundancy_profile_approx")(spark, d).first()
        assert approx.total_rows == exact.total_rows
        assert abs(approx.distinct_customers_est - exact.distinct_customers) <= \
            0.05 * exact.distinct_customers
        assert approx.redundant_rows_est == approx.total_rows - approx.distinct_customers_est
