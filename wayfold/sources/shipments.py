"""Build the trade graph between nations from an order database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.lengths import is_valid_measurement


def build_shipment_edges(
    lineitem: DataFrame,
    supplier: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    quantity: int,
) -> DataFrame:
    """Return one edge per cross-border shipment of ``quantity`` units, with its price rounded down as the length."""
    shipments = lineitem.where(
        (F.col("l_quantity") == quantity) & is_valid_measurement("l_extendedprice")
    )
    return (
        shipments.join(supplier, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .where(F.col("s_nationkey") != F.col("c_nationkey"))
        .select(
            F.col("s_nationkey").cast("long").alias("edge_1"),
            F.col("c_nationkey").cast("long").alias("edge_2"),
            F.floor("l_extendedprice").alias("length"),
        )
    )
