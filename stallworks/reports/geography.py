"""Geospatial reports on customer and seller locations and shipping cost by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, when, zeroifnull

from stallworks.functions.geo import great_circle_km
from stallworks.jobs import job
from stallworks.models.tables import TableProvider, open_tables
from stallworks.operators.clustering import fit_centres, nearest_centre
from stallworks.operators.joins import (
    join_dimensions,
    salted_join,
    inner_join_dimension,
)
from stallworks.operators.proximity import SiteIndex
from stallworks.operators.quantiles import exact_quantiles
from stallworks.operators.sizes import fits_broadcast
from stallworks.scratch import materialize

ZIP = "zip_code_prefix"
CUSTOMER_ZIP = f"customer_{ZIP}"
SELLER_ZIP = f"seller_{ZIP}"
AXES = ["lat", "lng"]

# Convergence tolerance: maximum distance, in degrees, from a hub to its demand-weighted centroid.
HUB_TOLERANCE = 0.01


def compute_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Locate each zip prefix at the median of its distinct points, which is robust to outliers."""
    points = (
        geolocation.select(f"geolocation_{ZIP}", "geolocation_lat", "geolocation_lng")
        .toDF(ZIP, "lat", "lng")
        .where(
            f"{ZIP} IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"
        )
        .distinct()
        .unpivot(ZIP, AXES, "axis", "degrees")
    )
    medians = exact_quantiles(points, [ZIP, "axis"], "degrees", {"median": 0.5})
    return medians.groupBy(ZIP).agg(
        F.max("value_count").alias("point_count"),
        *(
            F.max(when(medians.axis == axis, medians.median)).alias(axis)
            for axis in AXES
        ),
    )


def with_distance(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add seller and customer coordinates by zip prefix, and the `distance_km` between them.

    If the materialized `locations` table is too large to broadcast, skewed prefixes are salted.
    """
    dimensions = {
        f"{role}_{ZIP}": locations.select(
            *(col(c).alias(f"{role}_{c}") for c in (ZIP, *AXES))
        )
        for role in ("seller", "customer")
    }
    if fits_broadcast(locations):
        for join_key, dimension in dimensions.items():
            df = df.join(dimension, join_key, "left")
    else:
        df = join_dimensions(materialize(df), **dimensions)
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return df.withColumn("distance_km", distance)


def aggregate_freight_by_distance(
    tables: TableProvider, locations: DataFrame, band_km: int = 100
) -> DataFrame:
    """Aggregate item count, average freight and average delivery days by distance band."""
    customers = tables["stg_customers"].select("customer_id", CUSTOMER_ZIP)
    sellers = tables["stg_sellers"].select("seller_id", SELLER_ZIP)
    orders = inner_join_dimension(tables["stg_orders"], customers, "customer_id")
    # Items with the same order and seller ship together, so pre-aggregate them before the joins.
    items = tables["stg_order_items"]
    shipments = items.groupBy("order_id", "seller_id").agg(
        count("*").alias("items"), F.sum("freight_value").alias("freight")
    )
    shipments = salted_join(shipments, sellers, "seller_id", keys_from=(items, sellers))
    shipments = salted_join(
        shipments, orders, "order_id", keys_from=(items, tables["stg_orders"])
    )
    item_count = col("items")
    days = col("delivery_days")
    mean_days = F.sum(item_count * days) / F.sum(when(days.isNotNull(), item_count))
    band = (floor(col("distance_km") / band_km) * band_km).cast("int")
    return (
        with_distance(shipments, locations)
        .groupBy(band.alias("band_km"))
        .agg(
            F.sum(item_count).alias("item_count"),
            (F.sum("freight") / F.sum(item_count)).alias("avg_freight"),
            mean_days.alias("avg_delivery_days"),
        )
    )


def compute_demand_by_location(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Count distinct staged customers per zip prefix, keeping only prefixes with coordinates."""
    customer_counts = customers.groupBy(col(CUSTOMER_ZIP).alias(ZIP)).agg(
        count_distinct("customer_id").alias("customer_count")
    )
    return materialize(locations.select(ZIP, "lat", "lng").join(customer_counts, ZIP))


def compute_seller_coverage(
    customers: DataFrame, sellers: DataFrame, locations: DataFrame, radius_km: int = 50
) -> DataFrame:
    """Find the nearest seller zip and the seller count within `radius_km` of each customer zip."""
    origins = compute_demand_by_location(customers, locations).withColumnRenamed(
        ZIP, "origin"
    )
    seller_zips = sellers.select(
        col(SELLER_ZIP).alias(ZIP), col("seller_id").alias("tenant")
    )
    spatial_index = SiteIndex(
        seller_zips.join(locations, ZIP).withColumnRenamed(ZIP, "site")
    )
    return (
        origins.join(spatial_index.nearest(origins), "origin", "left")
        .join(spatial_index.count_within(origins, radius_km), "origin", "left")
        .select(
            col("origin").alias(CUSTOMER_ZIP),
            "customer_count",
            col("site").alias("nearest_seller_zip"),
            "distance_km",
            zeroifnull("tenants").alias(f"sellers_within_{radius_km}km"),
        )
    )


def propose_hubs(
    customers: DataFrame, locations: DataFrame, num_hubs: int = 12
) -> DataFrame:
    """Place hubs at demand-weighted centroids and assign each customer zip to the nearest one."""
    demand = compute_demand_by_location(customers, locations)
    centroids = fit_centres(demand, AXES, "customer_count", num_hubs, HUB_TOLERANCE)
    return demand.withColumn("hub", nearest_centre(AXES, centroids)).selectExpr(
        *demand.columns,
        "hub.number AS hub_no",
        "hub.position[0] AS hub_lat",
        "hub.position[1] AS hub_lng",
    )


@job
def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate noisy geolocation points to one location per zip prefix to avoid join fan-out."""
    return compute_zip_locations(open_tables(spark, data_dir)["geolocation"])


@job
def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freight and delivery time by seller-to-customer distance."""
    tables = open_tables(spark, data_dir)
    return aggregate_freight_by_distance(
        tables, materialize(compute_zip_locations(tables["geolocation"]))
    )


@job
def nearest_seller_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nearest-seller distance and seller count within 50 km to find underserved areas."""
    tables = open_tables(spark, data_dir)
    locations = materialize(compute_zip_locations(tables["geolocation"]))
    return compute_seller_coverage(
        tables["stg_customers"], tables["stg_sellers"], locations
    )


@job
def delivery_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose twelve delivery hubs close to demand and assign each customer zip prefix to one."""
    tables = open_tables(spark, data_dir)
    return propose_hubs(
        tables["stg_customers"], compute_zip_locations(tables["geolocation"])
    )
