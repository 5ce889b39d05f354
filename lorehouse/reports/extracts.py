"""Persist every report as a named extract for the dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from lorehouse.plans import conformed, saga, wide
from lorehouse.plans.build import build_missing, list_tables
from lorehouse.plans.model import Frames
from lorehouse.reports import definitions
from lorehouse.session import run_concurrently
from lorehouse.sources.store import TableStore

EXTRACTS = {
    "report_headline_counts": definitions.headline_counts,
    "report_name_lengths": definitions.name_lengths,
    "report_characters_per_film": definitions.characters_per_film,
    "report_notable_ships": definitions.notable_ships,
    "report_starship_groups": definitions.starship_groups,
    "report_size_comparison": definitions.size_comparison,
    "report_largest_entities": definitions.largest_entities,
    "report_universe_distribution": definitions.universe_distribution,
    "report_creature_type_stats": definitions.creature_type_stats,
    "report_top_creatures": definitions.top_creatures,
    "report_populated_locations": definitions.populated_locations,
    "report_power_ratings": definitions.power_ratings,
    "report_location_types": definitions.location_types,
    "report_film_timeline": definitions.film_timeline,
    "report_universe_summary": definitions.universe_summary,
    "report_location_details": definitions.location_details,
    "universe_stats": definitions.universe_stats,
    "obt_saga": wide.obt_saga,
    "obt_creatures": wide.obt_creatures,
    "obt_all_universes": wide.obt_all_universes,
    "film_list": saga.dim_films,
    "character_list": conformed.dim_characters,
    "location_list": conformed.dim_locations,
}
TABLE_LIST = "warehouse_tables"


def refresh_extracts(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    extract_dir: str,
    names: Sequence[str] = (),
) -> TableStore:
    """Fully refresh the named extracts (all by default), first building any missing upstream marts."""
    names = names or [TABLE_LIST, *EXTRACTS]
    models = [EXTRACTS[name] for name in names if name != TABLE_LIST]
    marts = [
        mart
        for model in models
        for mart in ([model] if model.stored else model.stored_inputs())
    ]
    build_missing(spark, raw_dir, warehouse_dir, marts)
    warehouse = TableStore(spark, warehouse_dir)
    extracts = TableStore(spark, extract_dir)
    resolver = Frames(spark, raw_dir, warehouse)

    def write_extract(name: str) -> None:
        extracts.write(
            name,
            list_tables(warehouse) if name == TABLE_LIST else resolver[EXTRACTS[name]],
        )

    run_concurrently(spark, write_extract, names)
    return extracts
