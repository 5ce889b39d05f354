"""Bridge tables for film appearances and the saga's other many-to-many relationships."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero, percentage
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import Contains, RuleList
from lorehouse.operators.constants import row_count_subquery
from lorehouse.operators.joins import materialize_and_join, join_dimension, salted_join
from lorehouse.operators.ordering import (
    nulls_last,
    ordered_string_agg,
    with_row_numbers,
)
from lorehouse.operators.reshape import union_by_name, unnest
from lorehouse.plans.model import table, view
from lorehouse.plans.staging import (
    CRAFT_KINDS,
    FILM_LIST_COLUMNS,
    stg_craft,
    stg_films,
    stg_people,
    stg_planets,
    stg_species,
)
from lorehouse.sources.scratch import materialize
from lorehouse.sources.tables import create_inline_table

# Film columns denormalized onto each link row.
FILM_COLUMNS = ("film_id", "title", "episode_id", "release_date")

# (character_id, species_id) pairs missing from the species' member lists.
SEED_SPECIES_LINKS = ((1, 1), (2, 2), (3, 2), (4, 1))

# The planets that are the story's main settings.
MAJOR_PLANET_IDS = range(1, 14)

# Sentinel that sorts films without an episode number last in story order.
UNNUMBERED_EPISODE = 999

# Rules that derive a planet's scene type from climate and terrain keywords.
SCENE_TYPES = RuleList(
    [
        ("Desert Scene", Contains("climate", ["arid", "desert"])),
        ("Desert Scene", Contains("terrain", ["desert"])),
        ("Ice Scene", Contains("climate", ["frozen", "ice", "frigid"])),
        ("Forest Scene", Contains("terrain", ["forest", "jungle", "rain"])),
        ("Urban Scene", Contains("terrain", ["city", "urban"])),
        ("Swamp Scene", Contains("climate", ["swamp"])),
        ("Swamp Scene", Contains("terrain", ["swamp"])),
        ("Hostile Environment Scene", Contains("climate", ["toxic"])),
        ("Hostile Environment Scene", Contains("terrain", ["lava", "volcanic"])),
    ],
    default="Mixed Scene",
)


def with_film_count(entities: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Add `film_count`, the number of rows in `links` for each entity."""
    counts = links.groupBy(key).agg(F.count("*").alias("film_count"))
    return entities.join(counts, key, "left").fillna({"film_count": 0})


def with_films(entities: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Add each entity's `film_count` and `film_appearances` (the titles in story order)."""
    story_order = [*nulls_last("episode_id"), "film_id"]
    films = ordered_string_agg(
        links,
        key,
        "title",
        name="film_appearances",
        size="film_count",
        order=story_order,
    )
    return entities.join(films, key, "left").fillna(
        {"film_count": 0, "film_appearances": "None"}
    )


def with_homeworld(people: DataFrame, planets: DataFrame) -> DataFrame:
    """Add `homeworld_name`. The join key is the planet id because names are not unique."""
    homeworlds = planets.select(
        F.col("planet_id").alias("homeworld_id"),
        F.col("planet_name").alias("homeworld_name"),
    )
    return join_dimension(people, homeworlds, "homeworld_id")


@table(stg_films, key=["film_id"])
def int_film_lists(films: DataFrame) -> DataFrame:
    """One row per film, with its id arrays and the columns to denormalize. Materialized so the JSON is parsed once."""
    array_columns = [f"{kind}_ids" for kind in FILM_LIST_COLUMNS]
    return films.select(
        *FILM_COLUMNS,
        surrogate_key("film_id").alias("film_key"),
        "director",
        *array_columns,
    )


@view(int_film_lists)
def listed_cast(films: DataFrame) -> DataFrame:
    """One row per film and character id in its cast list. Orphaned ids remain until joined to people."""
    return unnest(
        films, "character_ids", "people_id", *FILM_COLUMNS, "film_key", "director"
    )


@table(listed_cast, stg_people, key=["film_id", "people_id"])
def int_film_characters(cast: DataFrame, people: DataFrame) -> DataFrame:
    """One row per film and cast member, excluding orphaned character ids."""
    characters = people.select("people_id", "name", "gender", "birth_year")
    return cast.select("people_id", *FILM_COLUMNS).join(characters, "people_id")


@table(int_film_lists, stg_craft, key=["film_id", "craft_id"])
def int_film_craft(films: DataFrame, craft: DataFrame) -> DataFrame:
    """One row per film and craft, where the film lists the craft under the matching kind or the craft lists the film."""
    craft = craft.filter(F.col("kind").isin(*CRAFT_KINDS))
    film_links = [
        unnest(films, f"{kind}_ids", "craft_id", "film_id", F.lit(kind).alias("kind"))
        for kind in CRAFT_KINDS
    ]
    pairs = union_by_name(
        [*film_links, unnest(craft, "film_ids", "film_id", "craft_id", "kind")]
    ).distinct()
    return pairs.join(
        craft.select("craft_id", "kind", "craft_name"), ["craft_id", "kind"]
    ).join(films.select(*FILM_COLUMNS), "film_id")


@table(
    int_film_lists,
    stg_planets,
    stg_species,
    int_film_characters,
    int_film_craft,
    key=["film_id", "link_type", "entity_id"],
)
def bridge_film_links(
    films: DataFrame,
    planets: DataFrame,
    species: DataFrame,
    cast: DataFrame,
    film_craft: DataFrame,
) -> DataFrame:
    """One row per film and linked character, planet, species, starship or vehicle."""

    def select_link_columns(
        pairs: DataFrame, link_type: Column, id_column: str, name_column: str
    ) -> DataFrame:
        return pairs.select(
            "film_id",
            link_type.alias("link_type"),
            F.col(id_column).alias("entity_id"),
            surrogate_key("film_id", id_column).alias("link_key"),
            F.col("title").alias("film_title"),
            F.col(name_column).alias("entity_name"),
            "release_date",
        )

    def unnest_links(kind: str, entities: DataFrame) -> DataFrame:
        id_column = f"{kind}_id"
        name_column = f"{kind}_name"
        names = entities.select(id_column, name_column)
        pairs = unnest(films, f"{kind}_ids", id_column, *FILM_COLUMNS).join(
            names, id_column
        )
        return select_link_columns(pairs, F.lit(kind), id_column, name_column)

    return union_by_name(
        [
            select_link_columns(cast, F.lit("character"), "people_id", "name"),
            unnest_links("planet", planets),
            unnest_links("species", species),
            select_link_columns(film_craft, F.col("kind"), "craft_id", "craft_name"),
        ]
    )


@table(stg_species, stg_people, key=["character_id", "species_id"])
def bridge_character_species(species: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person and species that they belong to."""
    seed_links = create_inline_table(
        species.sparkSession, SEED_SPECIES_LINKS, "people_id bigint, species_id bigint"
    )
    pairs = (
        unnest(species, "member_ids", "people_id", "species_id")
        .unionByName(seed_links)
        .distinct()
    )
    return (
        pairs.join(people.select("people_id", "name", "raw_gender"), "people_id")
        .join(
            species.select("species_id", "species_name", "classification"), "species_id"
        )
        .select(
            F.col("people_id").alias("character_id"),
            "species_id",
            surrogate_key("people_id", "species_id").alias("character_species_key"),
            F.col("name").alias("character_name"),
            F.col("raw_gender").alias("gender"),
            "species_name",
            "classification",
        )
    )


def _count_shared_films(
    pairs: DataFrame, pilot_films: DataFrame, craft_films: DataFrame
) -> DataFrame:
    """Count the films that each craft and pilot have in common.

    Each pair is joined to the shorter of its two film lists, then semi-joined to the longer one.
    For a pilot who appears in most films, this limits join fan-out to the craft's film count.
    """
    use_craft_side = F.col("craft_film_count") <= F.col("pilot_film_count")

    def find_shared_films(
        condition: Column,
        smaller: DataFrame,
        smaller_key: str,
        larger: DataFrame,
        larger_key: str,
    ) -> DataFrame:
        candidates = salted_join(
            pairs.filter(condition).select("craft_id", "pilot_id"), smaller, smaller_key
        )
        return candidates.join(larger, [larger_key, "film_id"], "left_semi")

    from_craft = find_shared_films(
        use_craft_side, craft_films, "craft_id", pilot_films, "pilot_id"
    )
    from_pilot = find_shared_films(
        ~use_craft_side, pilot_films, "pilot_id", craft_films, "craft_id"
    )
    return (
        union_by_name([from_craft, from_pilot])
        .groupBy("craft_id", "pilot_id")
        .agg(F.count("*").alias("shared_film_count"))
    )


@table(
    stg_craft,
    stg_people,
    stg_planets,
    listed_cast,
    int_film_craft,
    key=["craft_id", "pilot_id"],
)
def bridge_craft_pilots(
    craft: DataFrame,
    people: DataFrame,
    planets: DataFrame,
    cast: DataFrame,
    film_craft: DataFrame,
) -> DataFrame:
    """One row per craft and pilot, with film counts and pilot versatility metrics."""
    pilot_films = materialize(
        cast.select(F.col("people_id").alias("pilot_id"), "film_id")
    )
    craft_films = materialize(film_craft.select("craft_id", "film_id"))
    craft_pilots = unnest(
        craft, "pilot_ids", "pilot_id", "craft_id", "kind", "craft_class"
    )
    pilot_details = people.select(
        F.col("people_id").alias("pilot_id"),
        F.col("name").alias("pilot_name"),
        "homeworld_id",
    )
    pilots = (
        craft_pilots.groupBy("pilot_id", "kind")
        .agg(
            F.count("*").alias("craft_piloted"),
            F.countDistinct("craft_class").alias("class_versatility"),
        )
        .join(pilot_details, "pilot_id")
        .join(
            pilot_films.groupBy("pilot_id").agg(F.count("*").alias("pilot_film_count")),
            "pilot_id",
            "left",
        )
    )
    pairs = join_dimension(
        craft_pilots, with_homeworld(pilots, planets), "pilot_id", "kind", how="inner"
    )
    pairs = join_dimension(
        pairs,
        craft_films.groupBy("craft_id").agg(F.count("*").alias("craft_film_count")),
        "craft_id",
    )
    pairs = materialize(pairs.drop("craft_class", "homeworld_id"))
    return pairs.join(
        _count_shared_films(pairs, pilot_films, craft_films),
        ["craft_id", "pilot_id"],
        "left",
    ).select(
        "craft_id",
        "pilot_id",
        "kind",
        surrogate_key("craft_id", "pilot_id").alias("craft_pilot_key"),
        "pilot_name",
        "homeworld_name",
        *[
            or_zero(column).alias(column)
            for column in ("pilot_film_count", "craft_film_count", "shared_film_count")
        ],
        "craft_piloted",
        "class_versatility",
        (F.col("craft_piloted") == 1).alias("is_signature_craft"),
    )


@view(int_film_characters, int_film_craft, stg_craft)
def character_starship_pairs(
    cast: DataFrame, film_craft: DataFrame, craft: DataFrame
) -> DataFrame:
    """One row per person and starship that share a film, flagged if the person is listed as its pilot."""
    is_starship = F.col("kind") == "starship"
    ships = film_craft.filter(is_starship).select(
        "film_id", F.col("craft_id").alias("starship_id"), "release_date"
    )
    co_appearances = materialize_and_join(
        cast.select("film_id", "people_id"), ships, "film_id"
    )
    pilots = unnest(
        craft.filter(is_starship),
        "pilot_ids",
        "people_id",
        F.col("craft_id").alias("starship_id"),
    )
    # Union the pilots in as rows with a null film_id to avoid a join against all pairs.
    return (
        union_by_name([co_appearances, pilots])
        .groupBy("people_id", "starship_id")
        .agg(
            F.count("film_id").alias("shared_film_count"),
            F.min("release_date").alias("first_release"),
            F.bool_or(F.isnull("film_id")).alias("is_listed_pilot"),
        )
        .filter(F.col("shared_film_count") > 0)
    )


def _film_sort_keys() -> dict[str, list[Column | str]]:
    """Return the film sort keys for story order and release order."""
    return {
        "chronological": [
            F.coalesce("episode_id", F.lit(UNNUMBERED_EPISODE)),
            "film_id",
        ],
        "release": [*nulls_last("release_date"), "film_id"],
    }


def _rank_appearances(links: DataFrame, id_column: str) -> DataFrame:
    """Rank each entity's films in story and release order, and add its `film_count`."""
    sort_orders = {f"{name}_number": order for name, order in _film_sort_keys().items()}
    appearances = links.select(id_column, "film_id", "episode_id", "release_date")
    return with_row_numbers(appearances, sort_orders, by=[id_column], size="film_count")


@table(listed_cast, stg_people, stg_films, key=["character_id", "film_id"])
def bridge_character_films(
    cast: DataFrame, people: DataFrame, films: DataFrame
) -> DataFrame:
    """One row per character appearance, ranked in story and release order."""
    ranked = _rank_appearances(cast, "people_id")
    return ranked.join(people, "people_id", "left_semi").select(
        F.col("people_id").alias("character_id"),
        "film_id",
        surrogate_key("people_id", "film_id").alias("character_film_key"),
        "chronological_number",
        "release_number",
        (F.col("chronological_number") == 1).alias("is_first_chronological"),
        (F.col("release_number") == 1).alias("is_first_release"),
        F.col("film_count").alias("character_film_count"),
        percentage("film_count", row_count_subquery(films), 1).alias("saga_percentage"),
    )


@table(int_film_lists, stg_planets, key=["film_id", "planet_id"])
def bridge_film_planets(films: DataFrame, planets: DataFrame) -> DataFrame:
    """One row per planet appearance, ranked in story and release order, with the planet's scene type."""
    ranked = _rank_appearances(
        unnest(films, "planet_ids", "planet_id", *FILM_COLUMNS), "planet_id"
    )
    return ranked.join(
        planets.select("planet_id", SCENE_TYPES.classify().alias("scene_type")),
        "planet_id",
    ).select(
        "film_id",
        "planet_id",
        surrogate_key("film_id", "planet_id").alias("film_planet_key"),
        "chronological_number",
        "release_number",
        (100 * F.col("film_count") / row_count_subquery(films)).alias(
            "saga_percentage"
        ),
        "scene_type",
    )


@table(int_film_lists, stg_planets, key=["film_id", "planet_id"])
def bridge_planet_settings(
    films: DataFrame,
    planets: DataFrame,
    major_settings: Collection[int] = MAJOR_PLANET_IDS,
) -> DataFrame:
    """One row per planet appearance, with first-appearance flags and the planet's significance."""
    appearances = unnest(films, "planet_ids", "planet_id", *FILM_COLUMNS)
    aggs = [
        F.min_by("film_id", F.struct(*order)).alias(name)
        for name, order in _film_sort_keys().items()
    ]
    first_films = (
        appearances.groupBy("planet_id")
        .agg(*aggs)
        .join(planets.select("planet_id", "planet_name"), "planet_id")
    )
    is_major = F.col("planet_id").isin(*major_settings)
    return join_dimension(appearances, first_films, "planet_id", how="inner").select(
        "film_id",
        "planet_id",
        F.col("title").alias("film_title"),
        "planet_name",
        *[
            (F.col("film_id") == F.col(name)).alias(f"is_first_{name}")
            for name in _film_sort_keys()
        ],
        F.when(is_major, "Major Setting")
        .otherwise("Minor Setting")
        .alias("planet_significance"),
    )
