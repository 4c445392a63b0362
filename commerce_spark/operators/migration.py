"""Migration of the old denormalized exports (wide orders, flat products) to
normalized tables, with rejects and a reconciliation gate; plus redundancy and
dependency profiling of the wide export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.extracts import ORDER_STATUSES
from .common import dense_ids, top_k
from .tables import first_per_key

SLOTS = (1, 2, 3)


def clean_status(status: Column) -> Column:
    return F.lower(F.trim(status))


def status_ok(status: Column) -> Column:
    """Null, or one of the five statuses after trimming and lower-casing."""
    return status.isNull() | clean_status(status).isin(*ORDER_STATUSES)


def extract_categories(flat_products: DataFrame) -> DataFrame:
    """Distinct category names as stored, numbered in binary name order."""
    names = (flat_products.where(F.col("category_name").isNotNull())
             .select(F.col("category_name").alias("name")).distinct())
    return dense_ids(names, ["name"], "category_id").select("category_id", "name")


def rekey_flat_products(flat_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Flat products with the inline category name replaced by its new id."""
    ids = categories.select(F.col("name").alias("category_name"), "category_id")
    return (flat_products.drop("category_id").join(ids, "category_name", "left")
            .select("product_id", "name", "description", "price", "stock", "category_id",
                    "created_at", "active"))


def extract_customers(wide_orders: DataFrame) -> DataFrame:
    """One customer per distinct email; name and phone from its earliest order."""
    rows = wide_orders.where(F.col("customer_email").isNotNull()).select(
        F.col("customer_email").alias("email"), F.col("customer_name").alias("name"),
        F.col("customer_phone").alias("phone"), "ordered_at", "order_id")
    per_email = first_per_key(rows, ["email"], [F.col("ordered_at").isNull(), F.col("ordered_at"),
                                                F.col("order_id")]).select("email", "name", "phone")
    return dense_ids(per_email, ["email"], "customer_id").select("customer_id", "name", "email",
                                                                  "phone")


def _with_customer(wide_orders: DataFrame, customers: DataFrame) -> DataFrame:
    ids = customers.select(F.col("email").alias("customer_email"), "customer_id")
    return wide_orders.join(ids, "customer_email", "left")


def extract_addresses(wide_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct address a migrated customer used, all flagged primary."""
    used = (_with_customer(wide_orders, customers)
            .where(F.col("customer_id").isNotNull() & F.col("customer_address").isNotNull()
                   & F.col("customer_city").isNotNull())
            .select("customer_id", F.col("customer_address").alias("street"),
                    F.col("customer_city").alias("city"),
                    F.col("customer_postal_code").alias("postal_code"))
            .distinct())
    return (dense_ids(used, ["customer_id", "street", "city", "postal_code"], "address_id")
            .select("address_id", "customer_id", "street", "city", "postal_code",
                    F.lit(True).alias("is_primary")))


def rekey_wide_orders(wide_orders: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order headers keyed to migrated customers, and the rejected wide rows.

    Returns (orders, rejected) where rejected has order_id and reason."""
    w = _with_customer(wide_orders, customers)
    reason = (F.when(F.col("customer_id").isNull(), "no_customer")
              .when(F.col("total").isNull() | (F.col("total") < 0), "bad_total")
              .when(~status_ok(F.col("status")), "bad_status"))
    judged = w.withColumn("reason", reason)
    orders = (judged.where(F.col("reason").isNull())
              .select("order_id", "customer_id", F.lit(None).cast("bigint").alias("address_id"),
                      "ordered_at", "total", clean_status(F.col("status")).alias("status")))
    rejected = judged.where(F.col("reason").isNotNull()).select("order_id", "reason")
    return orders, rejected


def slots(wide_orders: DataFrame) -> DataFrame:
    """The filled product slots of wide orders, one row each."""
    arr = F.array(*[F.struct(F.lit(n).alias("slot"), F.col(f"product{n}_name").alias("name"),
                             F.col(f"product{n}_price").alias("price"),
                             F.col(f"product{n}_quantity").alias("quantity")) for n in SLOTS])
    return (wide_orders.select("order_id", F.explode(arr).alias("s"))
            .select("order_id", "s.*").where(F.col("name").isNotNull()))


def unpivot_order_slots(orders: DataFrame, wide_orders: DataFrame,
                        flat_products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines from the filled slots of migrated orders, resolving products by exact name
    (lowest id on a shared name). Returns (lines, rejected_slots)."""
    by_name = (flat_products.where(F.col("name").isNotNull())
               .groupBy("name").agg(F.min("product_id").alias("product_id")))
    s = (slots(wide_orders.join(orders.select("order_id"), "order_id", "left_semi"))
         .join(by_name, "name", "left"))
    reason = (F.when(F.col("product_id").isNull(), "unknown_product")
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity")
              .when(F.col("price").isNull() | (F.col("price") < 0), "bad_price"))
    judged = s.withColumn("reason", reason)
    lines = (judged.where(F.col("reason").isNull())
             .select((F.col("order_id") * 10 + F.col("slot")).alias("item_id"), "order_id",
                     F.col("slot").cast("int").alias("slot"), "product_id", "quantity",
                     F.col("price").alias("unit_price"),
                     (F.col("quantity") * F.col("price")).cast("decimal(10,2)").alias("subtotal")))
    rejected = judged.where(F.col("reason").isNotNull()).select(
        "order_id", F.col("slot").cast("int").alias("slot"), "name", "reason")
    return lines, rejected


def reconcile_migration(wide_orders: DataFrame, orders: DataFrame, lines: DataFrame,
                        rejected_slots: DataFrame) -> DataFrame:
    """Counts and revenue before and after the migration, in one row."""
    filled = sum(F.col(f"product{n}_name").isNotNull().cast("bigint") for n in SLOTS)
    src = wide_orders.agg(F.count(F.lit(1)).alias("source_orders"),
                          F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)")
                          .alias("source_revenue"),
                          F.coalesce(F.sum(filled), F.lit(0)).cast("bigint").alias("source_slots"))
    migrated_orders = orders.select(F.count(F.lit(1))).scalar()
    migrated_revenue = orders.select(
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)")).scalar()
    migrated_lines = lines.select(F.count(F.lit(1))).scalar()
    rejected = rejected_slots.select(F.count(F.lit(1))).scalar()
    return src.select("source_orders", "source_revenue",
                      migrated_orders.alias("migrated_orders"),
                      migrated_revenue.alias("migrated_revenue"),
                      (F.col("source_orders") - migrated_orders).alias("rejected_orders"),
                      "source_slots", migrated_lines.alias("migrated_lines"),
                      rejected.alias("rejected_slots"))


def atomic_order_intake(wide_orders: DataFrame, flat_products: DataFrame) -> DataFrame:
    """Judge each wide order as one bundle; the first failing check is its reason."""
    names = flat_products.where(F.col("name").isNotNull()).select("name").distinct()
    s = slots(wide_orders).join(names.withColumn("_known", F.lit(True)), "name", "left")
    per_order = s.groupBy("order_id").agg(
        F.bool_or(F.col("quantity").isNull() | (F.col("quantity") < 1)
                  | F.col("price").isNull() | (F.col("price") < 0)).alias("_bad_line"),
        F.bool_or(F.col("_known").isNull()).alias("_unknown"))
    w = wide_orders.join(per_order, "order_id", "left")

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    reason = (F.when(blank("customer_email"), "missing_email")
              .when(blank("customer_name"), "missing_name")
              .when(F.col("customer_address").isNull() | F.col("customer_city").isNull(),
                    "missing_address")
              .when(F.col("total").isNull() | (F.col("total") < 0), "bad_total")
              .when(F.col("status").isNotNull()
                    & ~clean_status(F.col("status")).isin(*ORDER_STATUSES), "bad_status")
              .when(F.coalesce("_bad_line", F.lit(False)), "bad_line")
              .when(F.coalesce("_unknown", F.lit(False)), "unknown_product"))
    return w.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def redundancy_profile(wide_orders: DataFrame) -> DataFrame:
    agg = wide_orders.agg(F.count_distinct("customer_email").alias("distinct_customers"),
                          F.count(F.lit(1)).alias("total_rows"))
    return agg.select("distinct_customers", "total_rows",
                      (F.col("total_rows") - F.col("distinct_customers")).alias("redundant_rows"))


def redundancy_profile_approx(wide_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct emails: fixed-size sketches per task,
    merged across tasks, so memory does not grow with the number of emails."""
    agg = wide_orders.agg(F.approx_count_distinct("customer_email", rsd).cast("double")
                          .alias("distinct_customers_est"),
                          F.count(F.lit(1)).alias("total_rows"))
    return agg.select("distinct_customers_est", "total_rows",
                      (F.col("total_rows") - F.col("distinct_customers_est"))
                      .alias("redundant_rows_est"))


def most_repeated_customers(wide_orders: DataFrame, k: int = 10) -> DataFrame:
    counts = wide_orders.groupBy("customer_email").agg(F.count(F.lit(1)).alias("num_orders"))
    return top_k(counts, k, [F.col("num_orders").desc(),
                             F.col("customer_email").asc_nulls_last()]).select(
        "rank", "customer_email", "num_orders")


def anomaly_impact(wide_orders: DataFrame) -> DataFrame:
    """Per email: rows an update must touch, distinct copies of its data, and whether
    deleting cancelled orders would erase the customer."""
    cancelled = F.coalesce(clean_status(F.col("status")) == "cancelled", F.lit(False))
    return (wide_orders.where(F.col("customer_email").isNotNull())
            .groupBy("customer_email")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("customer_name").alias("names"),
                 F.count_distinct("customer_phone").alias("phones"),
                 F.count_distinct("customer_address").alias("addresses"),
                 F.bool_and(cancelled).alias("erased_by_delete")))


CUSTOMER_COLUMNS = ["customer_name", "customer_phone", "customer_address", "customer_city",
                    "customer_postal_code"]


def dependency_violations(wide_orders: DataFrame) -> DataFrame:
    """Left-hand values of the 3NF dependencies with more than one right-hand value
    (null counts as a value of its own)."""
    deps = F.array(*[F.struct(F.lit(f"customer_email->{c}").alias("dependency"),
                              F.col(c).alias("rhs")) for c in CUSTOMER_COLUMNS])
    cust = (wide_orders.where(F.col("customer_email").isNotNull())
            .select(F.col("customer_email").alias("lhs_value"), F.explode(deps).alias("d"))
            .select("d.dependency", "lhs_value", "d.rhs"))
    prod = (slots(wide_orders)
            .select(F.lit("product_name->product_price").alias("dependency"),
                    F.col("name").alias("lhs_value"), F.col("price").cast("string").alias("rhs")))
    pairs = cust.unionByName(prod)
    # Reduce to distinct (dependency, lhs, rhs) first; both steps aggregate map-side.
    per_value = (pairs.groupBy("dependency", "lhs_value", "rhs")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_value.groupBy("dependency", "lhs_value")
            .agg(F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("rows"))
            .where(F.col("distinct_values") > 1)
            .select("dependency", "lhs_value", "distinct_values",
                    F.col("rows").cast("bigint").alias("rows")))


def partial_batch_load(flat_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Judge daily chunks of flat products: a chunk loads only if every row passes.
    Returns the rows with their chunk date, pass flag and chunk acceptance."""
    known = categories.select("category_id").withColumn("_known", F.lit(True))
    p = flat_products.join(known, "category_id", "left")
    passes = (F.col("name").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0)
              & (F.col("stock").isNull() | (F.col("stock") >= 0))
              & (F.col("category_id").isNull() | F.col("_known").isNotNull()))
    return p.withColumn("chunk_date", F.to_date("created_at")).withColumn(
        "row_ok", F.coalesce(passes, F.lit(False))).drop("_known")
