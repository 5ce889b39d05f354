"""Input table schemas and readers, and small inline tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from json import dumps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# The typical Parquet row group size, and the minimum on-disk size that justifies a separate task.
ROW_GROUP_BYTES = 128 * 2**20
MIN_BYTES_PER_TASK = 256 * 2**10


def _build_raw_schema(column_names: str) -> str:
    """Build a raw table's DDL schema: a bigint id followed by the given columns as strings."""
    return ", ".join(
        ["id bigint", *[f"{name} string" for name in column_names.split()]]
    )


SCHEMAS = {
    "api_responses": (
        "response_id bigint, api_source string, endpoint string, kind string, pull_no int, url string, "
        "fetched_at timestamp, landed_at timestamp, http_status int, body string"
    ),
    "raw_people": _build_raw_schema(
        "name height mass hair_color skin_color eye_color birth_year gender homeworld created edited url"
    ),
    "raw_planets": _build_raw_schema(
        "name climate terrain gravity surface_water rotation_period orbital_period diameter population "
        "created edited url"
    ),
    "raw_species": _build_raw_schema(
        "name classification designation skin_colors hair_colors eye_colors spoken_language "
        "average_lifespan average_height people homeworld created edited url"
    ),
    "raw_films": _build_raw_schema(
        "title episode_id opening_crawl director producer release_date "
        "characters planets starships vehicles species created edited url"
    ),
    "raw_craft": _build_raw_schema(
        "kind name model manufacturer craft_class consumables cost_in_credits length_m max_atmosphering_speed "
        "cargo_capacity passengers crew hyperdrive_rating mglt pilots films created edited url"
    ),
    "raw_creatures": _build_raw_schema(
        "name is_default height weight base_experience sort_order types stats abilities moves species"
    ),
    "raw_moves": _build_raw_schema(
        "name power pp accuracy priority effect_chance move_type damage_class generation effect_entries"
    ),
    "raw_items": _build_raw_schema(
        "name cost fling_power rarity shop category attributes sprites"
    ),
    "raw_cards": _build_raw_schema(
        "code title type_code faction_code pack_code side_code keywords card_text flavor uniqueness "
        "cost strength advancement_cost agenda_points memory_cost trash_cost faction_cost pack_position "
        "quantity deck_limit minimum_deck_size influence_limit base_link"
    ),
    "raw_packs": _build_raw_schema(
        "code name cycle_code cycle_position pack_size date_release"
    ),
    "raw_lookups": _build_raw_schema(
        "endpoint code name side_code is_mini color damage_relations"
    ),
    "lineage_nodes": (
        "unique_id string, name string, resource_type string, package_name string, file_path string, "
        "is_enabled boolean, materialization string, access_level string, is_contract_enforced boolean, "
        "model_version string, description string, column_docs array<struct<name:string,description:string>>, "
        "source_name string, database_name string, schema_name string, table_identifier string, "
        "has_freshness boolean, test_kind string, column_name string, depends_on array<string>, raw_code string"
    ),
    "pages": "page_id bigint, url string, html string",
}

# Raw tables present in every warehouse, with one row per id.
KEYED_RAW_TABLES = (
    "raw_people",
    "raw_planets",
    "raw_species",
    "raw_films",
    "raw_craft",
    "raw_creatures",
    "raw_moves",
    "raw_cards",
    "raw_packs",
)

# String columns that contain JSON, by raw table.
JSON_COLUMNS = {
    "raw_species": ("people",),
    "raw_films": ("characters", "planets", "starships", "vehicles", "species"),
    "raw_craft": ("pilots", "films"),
    "raw_creatures": ("types", "stats", "abilities", "moves", "species"),
    "raw_moves": ("move_type", "damage_class", "generation", "effect_entries"),
    "raw_items": ("category", "attributes", "sprites"),
    "raw_lookups": ("damage_relations",),
}


def get_string_columns(table: str) -> list[str]:
    """Return the names of the string columns in a table's declared schema."""
    return [
        column.name
        for column in StructType.fromDDL(SCHEMAS[table])
        if column.dataType == StringType()
    ]


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table: a Parquet file or directory named `<table>.parquet`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table by name with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that fits in one row group, so expensive per-row work does not run in a single task.

    An input that is larger, or already has enough files for the available cores, is returned unchanged.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK,
    )
    if size_bytes > ROW_GROUP_BYTES or num_partitions < 2 * max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions)


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so reading it needs no Python worker."""
    field_names = StructType.fromDDL(schema).fieldNames()
    rows_json = dumps(
        [dict(zip(field_names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )
