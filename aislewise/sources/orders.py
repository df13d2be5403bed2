"""Build purchase lines from a normalised order schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_lines_from_orders(
    order_lines_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return one purchase line per order line with a matching order and product, using the customer as the member.

    All three tables grow, so there are no join hints: Spark chooses each join strategy by size and handles
    skewed keys. Product names are joined last, so the larger join shuffles only numeric data.
    """
    joined_df = order_lines_df.join(
        orders_df, F.col("l_orderkey") == F.col("o_orderkey")
    )
    return _join_products(joined_df, products_df).select(*_visit_key_columns(), "item")


def build_order_outline(
    order_lines_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the items and visits of ``build_lines_from_orders`` as separate rows, to count both without the large join.

    Lines without an order and orders without a line are included, so both counts are upper bounds.
    """
    items_df = _join_products(order_lines_df, products_df).select("item")
    return orders_df.select(*_visit_key_columns()).unionByName(
        items_df, allowMissingColumns=True
    )


def _join_products(order_lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    return order_lines_df.join(
        products_df, F.col("l_partkey") == F.col("p_partkey")
    ).withColumn("item", F.col("p_name"))


def _visit_key_columns() -> list[Column]:
    return [
        F.col("o_custkey").alias("member_id"),
        F.col("o_orderdate").cast("date").alias("purchase_date"),
    ]
