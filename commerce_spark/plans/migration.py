"""Migration jobs: wide order export and flat product export to normalized tables,
and profiling of the wide export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import migration as MG
from ..sources.extracts import Extracts
from ..sources.store import TableStore


class MigrationSteps:
    """The migration's intermediate results, each computed once and checkpointed
    where later steps reuse it (keyed dimensions are joined by several steps)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        x = Extracts(spark, data_dir)
        self.wide = x.wide_orders
        self.flat = x.flat_products
        self._cache: dict[str, DataFrame] = {}

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build().checkpoint()
        return self._cache[name]

    @property
    def categories(self) -> DataFrame:
        return self._keep("categories", lambda: MG.extract_categories(self.flat))

    @property
    def products(self) -> DataFrame:
        return MG.rekey_flat_products(self.flat, self.categories)

    @property
    def customers(self) -> DataFrame:
        return self._keep("customers", lambda: MG.extract_customers(self.wide))

    @property
    def addresses(self) -> DataFrame:
        return MG.extract_addresses(self.wide, self.customers)

    def _orders_and_rejects(self):
        if "orders" not in self._cache:
            orders, rejected = MG.rekey_wide_orders(self.wide, self.customers)
            self._cache["orders"] = orders.checkpoint()
            self._cache["rejected_orders"] = rejected
        return self._cache["orders"], self._cache["rejected_orders"]

    @property
    def orders(self) -> DataFrame:
        return self._orders_and_rejects()[0]

    @property
    def rejected_orders(self) -> DataFrame:
        return self._orders_and_rejects()[1]

    def _lines(self):
        if "lines" not in self._cache:
            lines, rejected = MG.unpivot_order_slots(self.orders, self.wide, self.flat)
            self._cache["lines"] = lines.checkpoint()
            self._cache["rejected_slots"] = rejected.checkpoint()
        return self._cache["lines"], self._cache["rejected_slots"]

    @property
    def lines(self) -> DataFrame:
        return self._lines()[0]

    @property
    def rejected_slots(self) -> DataFrame:
        return self._lines()[1]

    @property
    def reconciliation(self) -> DataFrame:
        return MG.reconcile_migration(self.wide, self.orders, self.lines, self.rejected_slots)


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category table of the migration: distinct flat-export category names, numbered in
    name order."""
    return MigrationSteps(spark, data_dir).categories


def rekey_flat_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat products with the inline category name replaced by its migrated id."""
    return MigrationSteps(spark, data_dir).products


def extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table of the migration: one per email, name and phone from its earliest
    order."""
    return MigrationSteps(spark, data_dir).customers


def extract_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address table of the migration: distinct addresses each migrated customer used."""
    return MigrationSteps(spark, data_dir).addresses


def rekey_wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrated order headers; publishes rejected wide rows with their reason."""
    steps = MigrationSteps(spark, data_dir)
    TableStore(spark, data_dir).publish(steps.rejected_orders, "rejected_orders")
    return steps.orders


def unpivot_order_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of the migration from the wide export's product slots; publishes
    rejected slots."""
    steps = MigrationSteps(spark, data_dir)
    TableStore(spark, data_dir).publish(steps.rejected_slots, "rejected_slots")
    return steps.lines


def reconcile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts, revenue and product slots before and after the migration."""
    return MigrationSteps(spark, data_dir).reconciliation


class ReconciliationError(RuntimeError):
    pass


def migrate_wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole migration, check that every source order and slot is either
    migrated or rejected, then publish the eight tables. A failed gate publishes
    nothing; a rerun publishes new versions that replace the old ones."""
    steps = MigrationSteps(spark, data_dir)
    rec = steps.reconciliation.collect()[0]
    rejected_orders_n = steps.rejected_orders.count()
    slots_of_rejected = MG.slots(steps.wide.join(steps.rejected_orders.select("order_id"),
                                                 "order_id", "left_semi")).count()
    if (rec["source_orders"] != rec["migrated_orders"] + rejected_orders_n
            or rec["source_slots"] != rec["migrated_lines"] + rec["rejected_slots"] + slots_of_rejected):
        raise ReconciliationError(f"migration does not reconcile: {rec.asDict()}")
    store = TableStore(spark, data_dir)
    tables = {"categories": steps.categories, "products": steps.products,
              "customers": steps.customers, "addresses": steps.addresses,
              "orders": steps.orders, "order_items": steps.lines,
              "rejected_orders": steps.rejected_orders, "rejected_slots": steps.rejected_slots}
    counts = []
    for name, written in store.publish_together(tables, "migration").items():
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def atomic_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each wide order as a bundle; publish the four parts of accepted bundles
    together and the rejected bundles with their reason."""
    x = Extracts(spark, data_dir)
    judged = MG.atomic_order_intake(x.wide_orders, x.flat_products).checkpoint()
    ok = judged.where("accepted")
    TableStore(spark, data_dir).publish_together({
        "customers": ok.select("customer_email", "customer_name", "customer_phone").distinct(),
        "addresses": ok.select("customer_email", "customer_address", "customer_city",
                               "customer_postal_code").distinct(),
        "orders": ok.select("order_id", "customer_email", "ordered_at", "total",
                            MG.clean_status(F.col("status")).alias("status")),
        "order_items": MG.slots(ok),
        "rejected": judged.where(~F.col("accepted")).select("order_id", "reason")}, "intake")
    return judged.select("order_id", "accepted", "reason")


def partial_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fully valid daily chunks to the product table; set failing chunks aside.
    Products that an earlier run has loaded are not loaded again."""
    x = Extracts(spark, data_dir)
    rows = MG.partial_batch_load(x.flat_products, x.categories).checkpoint()
    chunks = (rows.groupBy("chunk_date")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(~F.col("row_ok")).alias("bad_rows"))
              .withColumn("accepted", F.col("bad_rows") == 0))
    # chunk_date may be null (undated rows form one chunk): join on null-safe equality.
    judged = rows.alias("r").join(chunks.alias("c"),
                                  F.col("r.chunk_date").eqNullSafe(F.col("c.chunk_date")))
    cols = [f"r.{c}" for c in x.flat_products.columns]
    store = TableStore(spark, data_dir)
    loaded = store.read_appended("loaded_products", x.flat_products.schema).select("product_id").distinct()
    store.append(judged.where("c.accepted").select(*cols).join(loaded, "product_id", "left_anti").select(x.flat_products.columns),
                 "loaded_products")
    store.publish(judged.where(~F.col("c.accepted")).select(*cols, "r.row_ok"),
                  "failed_product_chunks")
    return chunks.select("chunk_date", "rows", "bad_rows", "accepted")


def redundancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer emails against rows of the wide export."""
    return MG.redundancy_profile(Extracts(spark, data_dir).wide_orders)


def redundancy_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same redundancy measure from a fixed-memory distinct-count sketch."""
    return MG.redundancy_profile_approx(Extracts(spark, data_dir).wide_orders)


def most_repeated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten emails with the most rows in the wide export."""
    return MG.most_repeated_customers(Extracts(spark, data_dir).wide_orders)


def anomaly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per email of the wide export: rows an update must touch, distinct
    names/phones/addresses, and whether deleting cancelled orders would erase the customer."""
    return MG.anomaly_impact(Extracts(spark, data_dir).wide_orders)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-hand values of the wide export's functional dependencies that have several
    right-hand values."""
    return MG.dependency_violations(Extracts(spark, data_dir).wide_orders)
