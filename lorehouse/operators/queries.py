"""Queries that apply the table operators and column helpers to the raw tables in `data_dir`."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import (
    or_zero,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.text import digits_only, null_if_placeholder, slug
from lorehouse.functions.urls import url_host, url_parameter, url_path
from lorehouse.functions.values import decimal_number, whole_number
from lorehouse.operators.calendars import Calendar
from lorehouse.operators.frequencies import frequent_values
from lorehouse.operators.merge import deduplicate
from lorehouse.operators.reshape import (
    empty_to_null,
    pivot,
    star,
    union_tables,
    unpivot,
)
from lorehouse.sources.tables import read_table

CARD_TYPES = (
    "agenda",
    "asset",
    "event",
    "hardware",
    "ice",
    "identity",
    "operation",
    "program",
    "resource",
    "upgrade",
)
DELIVERY_DAYS = Calendar(datetime(2025, 2, 25), datetime(2025, 4, 8), "day")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three surrogate keys per card: row, variant, and legacy variant (nulls treated as empty strings)."""
    variant_cols = ["faction_code", "type_code", "keywords"]
    return read_table(spark, data_dir, "raw_cards").select(
        F.col("id").alias("card_id"),
        surrogate_key("id", "code").alias("row_key"),
        surrogate_key(*variant_cols).alias("variant_key"),
        surrogate_key(*variant_cols, null_marker="").alias("legacy_variant_key"),
    )


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each URL."""
    responses = read_table(spark, data_dir, "api_responses")
    latest_responses = deduplicate(
        responses, ["url"], [F.desc("fetched_at"), F.desc("response_id")]
    )
    return latest_responses.select(
        "url", "response_id", "pull_no", "fetched_at", "http_status", "body"
    )


def pivot_card_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards in each pack, pivoted by card type."""
    return pivot(
        read_table(spark, data_dir, "raw_cards"),
        ["pack_code"],
        "type_code",
        CARD_TYPES,
        prefix="n_",
    )


def unpivot_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per card and numeric field, keeping the raw string value."""
    cards = read_table(spark, data_dir, "raw_cards").withColumnRenamed("id", "card_id")
    text_cols = [
        "code",
        "title",
        "faction_code",
        "pack_code",
        "side_code",
        "keywords",
        "card_text",
        "flavor",
        "uniqueness",
    ]
    unpivoted = unpivot(cards, keep=["card_id", "type_code"], remove=text_cols)
    return unpivoted.select("card_id", "field_name", "type_code", "field_value")


def union_unlike_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the people, species, planets and creatures tables by column name."""
    table_names = ["raw_people", "raw_species", "raw_planets", "raw_creatures"]
    columns = [
        "id",
        "name",
        "height",
        "mass",
        "weight",
        "homeworld",
        "classification",
        "climate",
        "created",
    ]
    return union_tables(
        {name: read_table(spark, data_dir, name) for name in table_names},
        include=columns,
    )


def clean_craft_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty and placeholder craft values with null, and derive seat counts and cost per passenger."""
    raw = empty_to_null(read_table(spark, data_dir, "raw_craft"))
    craft = raw.select(
        star(
            raw,
            excluded=["pilots", "films", "created", "edited", "url"],
            prefix="craft_",
        )
    )
    passengers = decimal_number("craft_passengers")
    crew = decimal_number("craft_crew")
    return craft.select(
        "craft_id",
        "craft_name",
        "craft_model",
        "craft_manufacturer",
        null_if_placeholder("craft_consumables").alias("craft_consumables"),
        slug("craft_manufacturer").alias("manufacturer_slug"),
        whole_number(digits_only("craft_crew")).alias("crew_digits"),
        safe_add(passengers, crew).alias("seats"),
        safe_subtract(passengers, crew).alias("spare_seats"),
        safe_divide(decimal_number("craft_cost_in_credits"), passengers).alias(
            "cost_per_passenger"
        ),
    )


def daily_spine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per endpoint and day, zero-filling days with no deliveries."""
    day = DELIVERY_DAYS.period_of("landed_at").alias("period_number")
    counts = (
        read_table(spark, data_dir, "api_responses")
        .groupBy("endpoint", day)
        .agg(
            F.count("*").alias("deliveries"),
            F.countDistinct("response_id").alias("responses"),
        )
    )
    return DELIVERY_DAYS.fill(counts, ["endpoint"]).select(
        F.col("period_start").cast("date").alias("date_day"),
        "endpoint",
        F.col("period_number").cast("int").alias("day_number"),
        "deliveries",
        "responses",
    )


def hourly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries for every hour in `DELIVERY_DAYS`, so outages appear as zeros even if the input is empty."""
    hours = replace(DELIVERY_DAYS, step="hour")
    by_hour = read_table(spark, data_dir, "api_responses").groupBy(
        hours.period_of("landed_at").alias("period_number")
    )
    return (
        hours.periods(spark)
        .join(by_hour.count(), "period_number", "left")
        .select(
            F.col("period_start").alias("hour_start"),
            or_zero("count").alias("deliveries"),
        )
    )


def height_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people's heights into 25 cm buckets from 50 to 250 cm, plus underflow and overflow buckets."""
    heights = read_table(spark, data_dir, "raw_people").select(
        whole_number("height").alias("height")
    )
    return heights.groupBy(width_bucket("height", 50, 250, 8).alias("bucket_no")).agg(
        F.count("*").alias("people_count"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path, and `utm_source` and `page` query parameters from each page's URL."""
    return read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host("url").alias("url_host"),
        url_path("url").alias("url_path"),
        url_parameter("url", "utm_source").alias("utm_source"),
        url_parameter("url", "page").alias("page_parameter"),
    )


def top_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent raw homeworld values among people with a non-null gender."""
    return frequent_values(
        read_table(spark, data_dir, "raw_people"),
        "homeworld",
        100,
        where=F.isnotnull("gender"),
    )
