"""Jobs that keep the customers in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import customers as C
from ..sources.extracts import Extracts
from ..sources.store import TableStore

_REGISTRATION = ("customer_id bigint, email string, name string, phone string, registered_at timestamp_ntz, "
                 "address_id bigint, street string, city string, postal_code string")


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers registered twice with emails that differ only in case; publish customers,
    orders, addresses and reviews together; return the removed customers and what they passed on."""
    x = Extracts(spark, data_dir)
    removed = C.duplicate_customers(x.customers).checkpoint()
    TableStore(spark, data_dir).publish_together({
        "customers": x.customers.join(removed, "customer_id", "left_anti").select(*x.customers.columns),
        **{name: C.passed_on(x.table(name), removed) for name in ("shop_orders", "addresses", "reviews")}}, "merged_customers")
    return C.merge_report(removed, {"orders": x.shop_orders, "addresses": x.addresses, "reviews": x.reviews})


def register_export_customers(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Register the wide export's customers that the store lacks, each with a primary address;
    return all that this job has registered. A rerun registers nobody twice.

    The registrations are appended in one write. The customer and address tables are derived from
    all of them, so a stop in between leaves nothing half done."""
    x = Extracts(spark, data_dir)
    store = TableStore(spark, data_dir)
    candidates = C.export_customers(x.wide_orders).checkpoint()
    store.append(C.register_customers(candidates, x.customers, x.addresses,
                                      store.read_appended("registrations", _REGISTRATION), as_of), "registrations")
    registered = store.read_appended("registrations", _REGISTRATION)
    store.publish_together({
        "customers": x.customers.unionByName(registered.select(*x.customers.columns)),
        "addresses": x.addresses.unionByName(registered.where("address_id IS NOT NULL").selectExpr(
            "address_id", "customer_id", "street", "city", "postal_code", "true AS is_primary", "registered_at AS created_at")),
        "refused": candidates.where("name IS NULL").drop("key")}, "registered_customers")
    return registered.drop("postal_code")
