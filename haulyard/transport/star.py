"""Dimensions and facts of the revenue star schema.

Surrogate keys are assigned sequentially from 1 in business key order. Fact rows with a null or
unknown dimension member are retained with a null surrogate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from haulyard.functions.numbers import money
from haulyard.functions.times import utc_date
from haulyard.operators.joins import join_aggregate, with_dimension_key
from haulyard.operators.ordered import with_row_number
from haulyard.operators.ranking import first_per_key
from haulyard.operators.versions import join_one_version
from haulyard.transport.trips import TRUCK_DAY_KEY, build_financial_aggregates


def dim_driver(records: DataFrame) -> DataFrame:
    """Build the driver dimension from each driver's latest staff record, without filling nulls."""
    latest = first_per_key(
        records, ["driver_id"], [desc("updated_at"), desc("record_id")]
    )
    return with_row_number(
        latest.drop("record_id", "updated_at"), ["driver_id"], "driver_sk"
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, including customers without jobs."""
    return with_row_number(customers, ["customer_id"], "customer_sk")


def dim_pricing_model(models: DataFrame) -> DataFrame:
    """Build the pricing model dimension, including unused models."""
    return with_row_number(models, ["pricing_model_id"], "pricing_model_sk")


def dim_job(orders: DataFrame) -> DataFrame:
    """Build the job dimension with surrogate keys for each job and its type."""
    job_types = orders.select("job_type").dropna().distinct()
    job_types = with_row_number(job_types, ["job_type"], "job_type_sk")
    jobs = with_row_number(orders.select("job_id", "job_type"), ["job_id"], "job_sk")
    return with_dimension_key(jobs, job_types, "job_type_sk", "job_type")


def _add_order_dimension_keys(
    orders: DataFrame, jobs: DataFrame, customers: DataFrame, pricing_models: DataFrame
) -> DataFrame:
    enriched = orders.join(jobs.select("job_id", "job_sk", "job_type_sk"), "job_id")
    enriched = with_dimension_key(enriched, customers, "customer_sk", "customer_id")
    return with_dimension_key(
        enriched, pricing_models, "pricing_model_sk", "pricing_model_id"
    )


def fact_trip(
    trips: DataFrame,
    trucks: DataFrame,
    sites: DataFrame,
    drivers: DataFrame,
    orders: DataFrame,
    jobs: DataFrame,
    customers: DataFrame,
    pricing_models: DataFrame,
) -> DataFrame:
    """Build exactly one fact row per trip. Customer and pricing model are looked up per job."""
    job_keys = _add_order_dimension_keys(
        orders, jobs, customers, pricing_models
    ).select("job_id", "job_sk", "customer_sk", "pricing_model_sk")
    enriched = trips.withColumnRenamed("trip_date", "date_key")
    for role in ("pickup", "drop"):
        enriched = with_dimension_key(
            enriched,
            sites,
            "site_sk",
            "site_id",
            source=f"{role}_site_id",
            name=f"{role}_site_sk",
        )
    enriched = join_one_version(enriched, trucks, "truck_id", "date_key", "truck_sk")
    enriched = with_dimension_key(enriched, drivers, "driver_sk", "driver_id")
    return join_aggregate(enriched, job_keys, ["job_id"]).select(
        "trip_id",
        "date_key",
        "truck_sk",
        "driver_sk",
        "customer_sk",
        "job_sk",
        "pickup_site_sk",
        "drop_site_sk",
        "pricing_model_sk",
        "trip_revenue",
        "trip_cost",
        "trip_miles",
    )


def fact_truck_day(trips: DataFrame, trucks: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one fact row per truck and working day, with its most frequent pickup site."""
    pickup_site = col("pickup_site_id")
    site_sort_key = when(pickup_site.isNotNull(), struct(-col("trips"), pickup_site))
    daily_totals = (
        trips.groupBy("truck_id", col("trip_date").alias("date_key"), pickup_site)
        .agg(
            *build_financial_aggregates(),
            count("*").alias("trips"),
            F.sum("trip_miles").alias("miles"),
        )
        .groupBy(*TRUCK_DAY_KEY)
        .agg(
            F.min(site_sort_key)["pickup_site_id"].alias("site_id"),
            *build_financial_aggregates("revenue", "cost"),
            F.sum("trips").alias("trip_count"),
            F.sum("miles").alias("miles_driven"),
        )
    )
    enriched = join_one_version(
        daily_totals, trucks, "truck_id", "date_key", "truck_sk"
    )
    return with_dimension_key(
        enriched, sites, "site_sk", "site_id", name="primary_site_sk"
    ).select(
        *TRUCK_DAY_KEY,
        "truck_sk",
        "primary_site_sk",
        "revenue",
        "cost",
        "margin",
        "trip_count",
        "miles_driven",
    )


def compute_job_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue, cost and margin per job id."""
    return trips.groupBy("job_id").agg(
        count("*").alias("trip_count"), *build_financial_aggregates()
    )


def fact_job(
    trips: DataFrame,
    orders: DataFrame,
    jobs: DataFrame,
    customers: DataFrame,
    pricing_models: DataFrame,
) -> DataFrame:
    """Build one fact row per open or completed job; amounts are zero for jobs without trips."""
    orders_with_totals = orders.join(compute_job_totals(trips), "job_id", "left")
    return _add_order_dimension_keys(
        orders_with_totals, jobs, customers, pricing_models
    ).select(
        "job_id",
        "job_sk",
        "customer_sk",
        "pricing_model_sk",
        "job_type_sk",
        utc_date("created_at").alias("created_date_key"),
        utc_date("completed_at").alias("completed_date_key"),
        *(
            money(amount).alias(f"job_{amount}")
            for amount in ("revenue", "cost", "margin")
        ),
    )
