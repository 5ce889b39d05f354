"""Map the loader's tables to the declared raw table schemas, so that a build can read a load's output."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.ingest.deliveries import RawColumn, deliveries
from lorehouse.ingest.loader import LOAD_LOG, read_raw
from lorehouse.ingest.records import table_name
from lorehouse.operators.reshape import union_by_name
from lorehouse.sources.store import TableStore
from lorehouse.sources.tables import JSON_COLUMNS, read_table, get_string_columns

# The loaded tables that make up each raw table, with their discriminator columns.
SOURCE_MAPPINGS = {
    "raw_people": {"saga_people": {}},
    "raw_planets": {"saga_planets": {}},
    "raw_species": {"saga_species": {}},
    "raw_films": {"saga_films": {}},
    "raw_craft": {
        "saga_starships": {"kind": "starship"},
        "saga_vehicles": {"kind": "vehicle"},
    },
    "raw_creatures": {"creatures_creatures": {}},
    "raw_moves": {"creatures_moves": {}},
    "raw_items": {"creatures_items": {}},
    "raw_cards": {"cards_cards": {}},
    "raw_packs": {"cards_packs": {}},
    "raw_lookups": {
        "cards_factions": {"endpoint": "factions"},
        "cards_types": {"endpoint": "card_types"},
        "creatures_types": {"endpoint": "creature_types"},
    },
}

# Maps raw column names to API field names where the two differ.
FIELD_NAMES = {"card_text": "text"}


def read_loaded_table(store: TableStore, name: str) -> DataFrame:
    """Build one raw table from the loader's tables. Endpoints that were never loaded add no rows."""
    columns = get_string_columns(name)
    fields = [FIELD_NAMES.get(column, column) for column in columns]
    json_fields = JSON_COLUMNS.get(name, ())
    text_fields = [field for field in fields if field not in json_fields]

    def read_endpoint(table: str, discriminators: dict[str, str]) -> DataFrame:
        df = (
            read_raw(store, table, *text_fields, documents=json_fields)
            .select("id", *fields)
            .toDF("id", *columns)
        )
        return df.withColumns(
            {column: F.lit(value) for column, value in discriminators.items()}
        )

    return union_by_name(
        read_endpoint(table, discriminators)
        for table, discriminators in SOURCE_MAPPINGS[name].items()
    )


def has_source(spark: SparkSession, raw_dir: str, name: str) -> bool:
    """Return whether `read_source` can find the raw table in `raw_dir`."""
    store = TableStore(spark, raw_dir)
    is_loaded = name in SOURCE_MAPPINGS and store.folder.exists(LOAD_LOG)
    return (
        store.folder.exists(f"{name}.parquet")
        or store.current(name) is not None
        or is_loaded
    )


def read_source(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a raw table from `<name>.parquet`, a stored table of that name, or the loader's tables in `raw_dir`."""
    store = TableStore(spark, raw_dir)
    if store.folder.exists(f"{name}.parquet") or not has_source(spark, raw_dir, name):
        return read_table(spark, raw_dir, name)
    return store.read(name) if store.current(name) else read_loaded_table(store, name)


def get_latest_landed_rows(
    responses: DataFrame, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the latest landed record per id as a full row, for each named raw table that has records."""
    targets_by_table = {
        table: (name, discriminators)
        for name in names
        for table, discriminators in SOURCE_MAPPINGS[name].items()
    }
    dfs_by_target = defaultdict(list)
    for batch in deliveries(
        responses.filter(table_name().isin(*targets_by_table)), per_pull=False
    ):
        name, discriminators = targets_by_table[batch.table]
        columns = [
            RawColumn(FIELD_NAMES.get(column, column), column, False, [])
            for column in get_string_columns(name)
        ]
        df = batch.rows(columns).drop("_id_origin")
        dfs_by_target[name].append(
            df.withColumns(
                {column: F.lit(value) for column, value in discriminators.items()}
            )
        )
    return {name: union_by_name(dfs) for name, dfs in dfs_by_target.items()}
