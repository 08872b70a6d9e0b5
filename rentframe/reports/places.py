"""Reports on addresses and their planar coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, octet_length

from rentframe.functions.numbers import is_finite
from rentframe.functions.text import lower_bytes
from rentframe.operators.nearest import find_nearest_site
from rentframe.operators.ranges import RangeAxis, join_ranges
from rentframe.plans.links import stores_with_address, with_address
from rentframe.sources.database import Database


def spatial_box_search(
    spark: SparkSession,
    data_dir: str,
    *,
    boxes: DataFrame | None = None,
    half_width: float = 2.0,
    half_height: float = 1.5,
) -> DataFrame:
    """Find the addresses in each bounding box, bounds inclusive. Defaults to one box centered on each store.

    ``boxes`` has columns ``min_x``, ``max_x``, ``min_y`` and ``max_y``. Any others are passed through as labels.
    """
    db = Database(spark, data_dir)
    if boxes is None:
        x, y = col("x"), col("y")
        bounds = {
            "min_x": x - half_width,
            "max_x": x + half_width,
            "min_y": y - half_height,
            "max_y": y + half_height,
        }
        boxes = (
            _select_valid_coordinates(
                stores_with_address(db), "manager_staff_id", "store_id"
            )
            .withColumns(bounds)
            .drop("x", "y")
        )
    label_columns = boxes.drop("min_x", "max_x", "min_y", "max_y").columns
    addresses = _select_valid_coordinates(db["address"], "address_id")
    axes = RangeAxis("x", "min_x", "max_x"), RangeAxis("y", "min_y", "max_y")
    return join_ranges(addresses, boxes, *axes, point_id="address_id").select(
        *label_columns, "address_id"
    )


def nearest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's nearest store and whether it is their home store. Excludes (0, 0) as an unknown location."""
    db = Database(spark, data_dir)
    has_location = "x != 0 OR y != 0"
    stores = _select_valid_coordinates(
        stores_with_address(db).withColumnRenamed("store_id", "site_id"), "site_id"
    ).where(has_location)
    customer_locations = with_address(db, db["renter"], "customer_id", "location")
    customers = _select_valid_coordinates(
        customer_locations, "customer_id", "store_id"
    ).where(has_location)
    return find_nearest_site(customers, stores).selectExpr(
        "customer_id",
        "site_id AS nearest_store_id",
        "distance",
        "site_id = store_id AS is_home_store",
    )


def _select_valid_coordinates(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, "location.x", "location.y").where(
        is_finite("x") & is_finite("y")
    )


def binary_convert_lower(
    spark: SparkSession, data_dir: str, *, charset: str = "ISO-8859-1"
) -> DataFrame:
    """Lowercase each city's UTF-8 bytes both as binary (a no-op) and as text decoded with ``charset``."""
    city_bytes = col("city").cast("binary")
    return Database(spark, data_dir)["address"].select(
        "address_id",
        F.hex(lower_bytes(city_bytes)).alias("binary_lower_hex"),
        lower_bytes(city_bytes, charset).alias("converted_lower"),
        octet_length("city").alias("byte_length"),
        char_length("city").alias("char_length"),
    )
