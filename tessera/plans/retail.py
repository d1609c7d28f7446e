"""Jobs over the retailer's order lines, read through clean column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import clean_column_names, clean_name
from tessera.operators import sales
from tessera.sources.store import Workspace
from tessera.sources.tables import scan

# Spark type names and the field types they are listed as.
FIELD_TYPES = {"string": "STRING", "bigint": "INTEGER", "int": "INTEGER", "double": "FLOAT", "float": "FLOAT",
               "boolean": "BOOLEAN", "date": "DATE", "timestamp": "TIMESTAMP", "timestamp_ntz": "TIMESTAMP"}


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_column_names(scan(spark, data_dir, "superstore"))


def retail_clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order lines under clean names, published as the stored view ``superstore_clean``."""
    ws = Workspace(spark, data_dir)
    raw = scan(spark, data_dir, "superstore")
    clean_column_names(raw.limit(0))
    select = ", ".join(f"`{c}` AS `{clean_name(c)}`" for c in raw.columns)
    return ws.replace_view("superstore_clean", f"SELECT {select} FROM {ws.source('superstore')}")


RETAIL_CLEAN_COLUMNS_SQL = """SELECT * FROM superstore"""


def table_schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column name, field type, nullability mode and description of the raw order table."""
    schema = scan(spark, data_dir, "superstore").schema
    rows = [(i + 1, f.name, FIELD_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString().upper()),
             "NULLABLE" if f.nullable else "REQUIRED", f.metadata.get("comment"))
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "ordinal bigint, name string, field_type string, mode string, description string")


TABLE_SCHEMA_LISTING_SQL = """
SELECT CAST(ordinal_position AS BIGINT) AS ordinal, column_name AS name,
  CASE data_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'BIGINT' THEN 'INTEGER' WHEN 'INTEGER' THEN 'INTEGER'
    WHEN 'DOUBLE' THEN 'FLOAT' WHEN 'BOOLEAN' THEN 'BOOLEAN' WHEN 'DATE' THEN 'DATE'
    WHEN 'TIMESTAMP' THEN 'TIMESTAMP' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP' ELSE upper(data_type) END AS field_type,
  CASE WHEN is_nullable = 'YES' THEN 'NULLABLE' ELSE 'REQUIRED' END AS mode, CAST(NULL AS VARCHAR) AS description
FROM information_schema.columns WHERE table_name = 'superstore'
"""


def subcategories_in_region(spark: SparkSession, data_dir: str, region: str = "West") -> DataFrame:
    return sales.distinct_values(clean_orders(spark, data_dir), "sub_category", F.col("region") == region)


SUBCATEGORIES_IN_REGION_SQL = "SELECT DISTINCT sub_category FROM superstore WHERE region = 'West' ORDER BY 1"


def orders_by_ship_mode(spark: SparkSession, data_dir: str, category: str = "Technology") -> DataFrame:
    return sales.count_by(clean_orders(spark, data_dir), "ship_mode", F.col("category") == category)


ORDERS_BY_SHIP_MODE_SQL = """SELECT ship_mode, count(*)::BIGINT AS order_count FROM superstore
WHERE category = 'Technology' GROUP BY ship_mode ORDER BY order_count DESC"""


def top_customers_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_by_sum(clean_orders(spark, data_dir), "customer_id", "profit", 10)


TOP_CUSTOMERS_BY_PROFIT_SQL = """SELECT customer_id, sum(profit) AS total_profit FROM superstore
GROUP BY customer_id ORDER BY total_profit DESC NULLS LAST, customer_id LIMIT 10"""


def average_discount(spark: SparkSession, data_dir: str, category: str = "Technology", region: str = "East") -> DataFrame:
    where = (F.col("category") == category) & (F.col("region") == region)
    return sales.filtered_average(clean_orders(spark, data_dir), "discount", where, "avg_discount")


AVERAGE_DISCOUNT_SQL = "SELECT avg(discount) AS avg_discount FROM superstore WHERE category = 'Technology' AND region = 'East'"


def customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.unique_by(clean_orders(spark, data_dir), "segment", "customer_id", "unique_customers")


CUSTOMERS_PER_SEGMENT_SQL = """SELECT segment, count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM superstore GROUP BY segment ORDER BY unique_customers DESC"""


def product_sales(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    return sales.product_sales(clean_orders(spark, data_dir), ids)


PRODUCT_SALES_SQL = """SELECT product_id, min(product_name) AS product_name, sum(sales) AS total_sales
FROM superstore WHERE starts_with(product_id, 'FUR-BO-') GROUP BY product_id ORDER BY total_sales DESC"""


def trailing_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.trailing_monthly_revenue(clean_orders(spark, data_dir), 12)


TRAILING_MONTHLY_REVENUE_SQL = """
WITH a AS (SELECT CAST(date_trunc('month', max(order_date)) AS DATE) AS anchor FROM superstore)
SELECT strftime(order_date, '%Y-%m') AS year_month, sum(sales) AS monthly_revenue
FROM superstore, a WHERE order_date >= anchor - INTERVAL 12 MONTH AND order_date < anchor
GROUP BY 1 ORDER BY 1"""


def loss_making_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.loss_makers(clean_orders(spark, data_dir), "sub_category")


LOSS_MAKING_SUBCATEGORIES_SQL = """SELECT sub_category, sum(profit) AS total_profit FROM superstore
GROUP BY sub_category HAVING sum(profit) < 0 ORDER BY total_profit"""


def top_states_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_n_per_group(clean_orders(spark, data_dir), "region", "state", 3)


TOP_STATES_PER_REGION_SQL = """
SELECT * FROM (SELECT region, state, sum(sales) AS total_sales,
  CAST(rank() OVER (PARTITION BY region ORDER BY sum(sales) DESC NULLS LAST) AS BIGINT) AS sales_rank
  FROM superstore GROUP BY region, state) WHERE sales_rank <= 3"""


def best_subcategory_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.best_per_group(clean_orders(spark, data_dir), "region", "sub_category")


BEST_SUBCATEGORY_PER_REGION_SQL = """
SELECT region, sub_category, total_sales FROM (SELECT region, sub_category, sum(sales) AS total_sales,
  row_number() OVER (PARTITION BY region ORDER BY sum(sales) DESC NULLS LAST, sub_category) AS rn
  FROM superstore GROUP BY region, sub_category) WHERE rn = 1"""


def most_improved_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.year_pair_growth(clean_orders(spark, data_dir), "sub_category", 2016, 2017, 5)


MOST_IMPROVED_SUBCATEGORIES_SQL = """
SELECT * FROM (SELECT sub_category, sum(sales) FILTER (WHERE year(order_date) = 2016) AS sales_2016,
  sum(sales) FILTER (WHERE year(order_date) = 2017) AS sales_2017,
  sum(sales) FILTER (WHERE year(order_date) = 2017) - sum(sales) FILTER (WHERE year(order_date) = 2016) AS yoy_delta
  FROM superstore GROUP BY sub_category) WHERE sales_2016 IS NOT NULL AND sales_2017 IS NOT NULL
ORDER BY yoy_delta DESC, sub_category LIMIT 5"""


def yearly_sales_growth(spark: SparkSession, data_dir: str, sub_category: str = "Phones") -> DataFrame:
    return sales.yoy_growth(clean_orders(spark, data_dir), F.col("sub_category") == sub_category)


YEARLY_SALES_GROWTH_SQL = """
WITH y AS (SELECT CAST(year(order_date) AS BIGINT) AS year, sum(sales) AS yearly_revenue FROM superstore
  WHERE sub_category = 'Phones' GROUP BY 1),
p AS (SELECT *, lag(yearly_revenue) OVER (ORDER BY year) AS prev_revenue FROM y)
SELECT year, yearly_revenue, prev_revenue,
  100.0 * (yearly_revenue - prev_revenue) / nullif(prev_revenue, 0) AS yoy_pct FROM p ORDER BY year"""


def monthly_sales_moving_average(spark: SparkSession, data_dir: str, segment: str = "Corporate") -> DataFrame:
    return sales.moving_average(clean_orders(spark, data_dir), F.col("segment") == segment, 3)


MONTHLY_SALES_MOVING_AVERAGE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS monthly_revenue
  FROM superstore WHERE segment = 'Corporate' GROUP BY 1)
SELECT month, monthly_revenue, avg(monthly_revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma_3
FROM m ORDER BY month"""


def margin_by_quarter(spark: SparkSession, data_dir: str, sub_category: str = "Tables") -> DataFrame:
    return sales.margin_by_quarter(clean_orders(spark, data_dir), "region", F.col("sub_category") == sub_category)


MARGIN_BY_QUARTER_SQL = """
SELECT region, CAST(date_trunc('quarter', order_date) AS DATE) AS year_quarter, sum(sales) AS total_sales,
  sum(profit) AS total_profit, sum(profit) / nullif(sum(sales), 0) AS profit_margin, avg(discount) AS avg_discount,
  count(*)::BIGINT AS row_count
FROM superstore WHERE sub_category = 'Tables' GROUP BY 1, 2"""
