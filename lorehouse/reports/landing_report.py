"""End-to-end pipeline from landed responses to a dashboard extract: load, build, validate and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import rounded_mean
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import classify_by_band
from lorehouse.ingest.landing import read_landing
from lorehouse.ingest.loader import load_responses, read_raw
from lorehouse.ingest.saga import PERSON_TEXT_FIELDS
from lorehouse.plans.build import validate_and_publish
from lorehouse.plans.saga_links import with_homeworld
from lorehouse.plans.staging import stg_people, stg_planets
from lorehouse.plans.wide import SIZE_CLASSES
from lorehouse.quality.rules import NotNull, Unique
from lorehouse.quality.runner import Check
from lorehouse.sources.store import TableStore
from lorehouse.sources.tables import get_string_columns

DIMENSION_TABLE = "dim_landed_characters"
EXTRACT_TABLE = "report_landed_heights"
KEY_CHECKS = (
    Check("character_key_not_null", DIMENSION_TABLE, NotNull("character_key")),
    Check("character_key_unique", DIMENSION_TABLE, Unique(["character_key"])),
)


def landed_characters(store: TableStore) -> DataFrame:
    """Build the character dimension from the latest records in the loader's raw tables."""
    people = stg_people(
        read_raw(
            store, "saga_people", *get_string_columns("raw_people"), keep_retired=False
        )
    )
    planets = stg_planets(
        read_raw(
            store,
            "saga_planets",
            *get_string_columns("raw_planets"),
            keep_retired=False,
        )
    )
    return with_homeworld(people, planets).select(
        "people_id",
        surrogate_key("people_id").alias("character_key"),
        F.col("name").alias("character_name"),
        F.col("height").alias("height_cm"),
        F.col("mass").alias("mass_kg"),
        "gender",
        "homeworld_name",
    )


def height_report(characters: DataFrame) -> DataFrame:
    """Return the character count, height statistics and known-homeworld count per height category."""
    return characters.groupBy(
        classify_by_band("height_cm", SIZE_CLASSES["height"], "Unknown").alias(
            "height_category"
        )
    ).agg(
        F.count("*").alias("entity_count"),
        rounded_mean("height_cm", places=1).alias("avg_height_cm"),
        F.min("height_cm").alias("min_height_cm"),
        F.max("height_cm").alias("max_height_cm"),
        F.count("homeworld_name").alias("with_origin"),
    )


def load_and_report(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Run all stages and return the extract. If a key check on the dimension fails, no report is published."""
    store = TableStore(spark, warehouse_dir)
    responses = read_landing(spark, landing_dir).filter(
        F.col("endpoint").isin("people", "planets")
    )
    load_responses(responses, store, "saga", whole_fields=PERSON_TEXT_FIELDS)
    characters = store.read(
        validate_and_publish(
            store, DIMENSION_TABLE, landed_characters(store), KEY_CHECKS
        )
    )
    return store.save(EXTRACT_TABLE, height_report(characters))
