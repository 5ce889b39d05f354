"""Descriptive tables that share the saga marts' keys and add editorial categories and curated labels."""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero, safe_add, safe_divide
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import (
    Contains,
    RuleList,
    classify_by_band,
    classify_by_keyword,
    classify_by_value,
    translate,
)
from lorehouse.functions.text import null_if_placeholder, format_amount
from lorehouse.functions.values import decimal_number
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.ordering import ordered_string_agg
from lorehouse.operators.reshape import pivot, unnest
from lorehouse.plans.craft import filter_by_kind
from lorehouse.plans.labels import with_curated_labels, is_warship
from lorehouse.plans.model import table
from lorehouse.plans.saga import IMPORTANCE_BY_FILMS
from lorehouse.plans.saga_links import (
    bridge_character_species,
    int_film_characters,
    int_film_craft,
    int_film_lists,
    listed_cast,
    with_film_count,
    with_films,
)
from lorehouse.plans.staging import (
    CRAFT_KINDS,
    PLANET_MEASURES,
    TRILOGIES,
    stg_craft,
    stg_films,
    stg_people,
    stg_planets,
    stg_species,
)
from lorehouse.sources.scratch import materialize

# Minimum film count for a planet or species to be notable without a curated label.
NOTABLE_FILM_COUNT = 3
TIERS_BY_FILMS = [(">", 2, "A"), (">", 1, "B")]

# Mappings from curated role to narrative role and per-film significance.
LEAD_ROLE = "Protagonist/Antagonist"
NARRATIVE_ROLES = {LEAD_ROLE: "Key Character", "Major": "Major Character"}
SIGNIFICANCE = {LEAD_ROLE: "Crucial", "Major": "Significant", "Supporting": "Important"}

# Era and importance of each trilogy.
ERAS = {
    "Prequel Trilogy": "Republic Era",
    "Original Trilogy": "Imperial Era",
    "Sequel Trilogy": "New Republic Era",
}
FILM_IMPORTANCE = {
    "Foundational": ["Original Trilogy"],
    "Main Saga": ["Prequel Trilogy", "Sequel Trilogy"],
}

# Craft roles by lowercased craft class.
CRAFT_ROLES = {
    "Combat": ["starfighter", "interceptor", "bomber", "assault ship"],
    "Transport": ["freighter", "light freighter", "transport"],
    "Personal": ["yacht", "patrol craft", "sail barge", "speeder"],
    "Capital Ship": ["battlecruiser", "cruiser", "dreadnought"],
}

# Keyword rules for planet terrain, species classification and species designation.
TERRAINS = {
    "Mountainous": ["mountain"],
    "Jungle": ["jungle"],
    "Desert": ["desert"],
    "Forested": ["forest"],
    "Oceanic": ["ocean", "sea"],
    "Swamp": ["swamp"],
    "Urban": ["city", "urban"],
}
SPECIES_TYPES = {
    "Mammalian": ["mammal"],
    "Reptilian": ["reptile"],
    "Amphibian": ["amphibian"],
    "Insectoid": ["insect"],
    "Sentient": ["sentient"],
}
SENTIENCE = {"Non-sentient": ["non-sentient"], "Sentient": ["sentient"]}

# The air and snow class rules must precede the ground rule, whose "speeder" keyword would otherwise match first.
VEHICLE_TERRAINS = RuleList(
    [
        ("Air", Contains("craft_class", ["airspeeder"])),
        ("Snow/Ice", Contains("craft_class", ["snow"])),
        ("Ground", Contains("craft_class", ["walker", "speeder", "crawler"])),
        ("Water", Contains("craft_class", ["submarine"])),
        (
            "Ground/Water",
            Contains("craft_class", ["barge"]),
            Contains("craft_class", ["sail"]),
        ),
        ("Snow/Ice", Contains("craft_name", ["snow"])),
        ("Air/Ground", Contains("craft_class", ["repulsor"])),
    ],
    default="Multi-terrain",
)

# Starship roles by craft class keyword.
STARSHIP_ROLES = {
    "Combat - Fighter": ["fighter", "interceptor"],
    "Combat - Capital Ship": ["destroyer", "cruiser", "battleship", "dreadnought"],
    "Combat - Bomber": ["bomber"],
    "Transport": ["transport"],
    "Personal/Diplomatic": ["shuttle", "yacht", "pleasure craft"],
    "Cargo": ["freighter"],
    "Battle Station": ["station"],
}

# Starship bands by hyperdrive rating, cost in credits and length in metres.
DRIVE_CLASSES = [
    ("<=", 0.5, "Ultra Fast"),
    ("<=", 1, "Very Fast"),
    ("<=", 2, "Fast"),
    ("<=", 3, "Average"),
    ("<=", 4, "Slow"),
    (">", 4, "Very Slow"),
]
COST_CLASSES = [
    (">=", 1e9, "Capital Investment"),
    (">=", 1e8, "Military Grade"),
    (">=", 1e7, "Very Expensive"),
    (">=", 1e6, "Expensive"),
    (">=", 1e5, "Moderate"),
    (">=", 0, "Affordable"),
]
STARSHIP_SIZES = [
    (">", 10000, "Massive (Station)"),
    (">", 1000, "Huge (Capital Ship)"),
    (">", 500, "Very Large"),
    (">", 100, "Large"),
    (">", 50, "Medium"),
    (">", 20, "Small"),
    (">=", 0, "Tiny"),
]


@table(stg_people, listed_cast, stg_craft, bridge_character_species, key=["people_id"])
def fact_saga_characters(
    people: DataFrame, cast: DataFrame, craft: DataFrame, membership: DataFrame
) -> DataFrame:
    """One row per person, with their lowest species id, film and craft counts, and character tier."""
    craft_counts = pivot(
        unnest(craft, "pilot_ids", "people_id", "kind"),
        ["people_id"],
        "kind",
        CRAFT_KINDS,
        suffix="_count",
    )
    species = membership.groupBy(F.col("character_id").alias("people_id")).agg(
        F.min("species_id").alias("species_id")
    )
    characters = with_film_count(people, cast, "people_id").join(
        craft_counts, "people_id", "left"
    )
    tier = F.when(F.col("role") == LEAD_ROLE, "S").otherwise(
        classify_by_band("film_count", TIERS_BY_FILMS, "C")
    )
    return with_curated_labels(
        characters.join(species, "people_id", "left"),
        "character",
        "role",
        "affiliation",
        "gift",
    ).select(
        "people_id",
        surrogate_key("people_id").alias("character_key"),
        F.col("name").alias("character_name"),
        "homeworld_id",
        "species_id",
        "birth_year",
        "hair_color",
        "skin_color",
        "eye_color",
        "film_count",
        *[or_zero(column).alias(column) for column in craft_counts.columns[1:]],
        "affiliation",
        "gift",
        tier.alias("character_tier"),
    )


@table(int_film_characters, key=["character_id", "film_id"])
def bridge_character_roles(cast: DataFrame) -> DataFrame:
    """One row per character appearance, with the character's narrative role."""
    labelled_cast = with_curated_labels(cast, "character", "role", "alignment", "gift")
    is_minor_with_birth_year = (F.col("role") == "Minor") & F.isnotnull("birth_year")
    return labelled_cast.select(
        F.col("people_id").alias("character_id"),
        "film_id",
        classify_by_value("episode_id", TRILOGIES, "Anthology Films").alias(
            "film_saga"
        ),
        F.when(is_minor_with_birth_year, "Notable")
        .otherwise(F.col("role"))
        .alias("character_role"),
        translate("role", NARRATIVE_ROLES, "Supporting Character").alias(
            "narrative_role"
        ),
        translate("role", SIGNIFICANCE, "Background").alias("film_significance"),
        "alignment",
        (F.col("gift") != "None").alias("is_gifted"),
    )


@table(stg_craft, stg_people, listed_cast, int_film_craft, key=["craft_id", "pilot_id"])
def bridge_pilot_profiles(
    craft: DataFrame, people: DataFrame, cast: DataFrame, film_craft: DataFrame
) -> DataFrame:
    """One row per craft and pilot, with the pilot's skill, affiliation and era, the craft's role, and both film lists."""
    craft = with_films(craft, materialize(film_craft), "craft_id").withColumnRenamed(
        "film_appearances", "craft_films"
    )
    people = with_films(people, cast, "people_id").withColumnRenamed(
        "film_appearances", "pilot_films"
    )
    craft_pilots = unnest(
        craft,
        "pilot_ids",
        "people_id",
        "craft_id",
        "craft_name",
        "craft_class",
        "craft_films",
    )
    pairs = craft_pilots.join(
        people.select("people_id", "name", "birth_year", "pilot_films"), "people_id"
    ).withColumns(
        {
            "flies_warship": is_warship(),
            "pilot_and_craft": F.concat_ws("-", "people_id", "craft_id"),
        }
    )
    pairs = with_curated_labels(
        pairs, "pilot", "pilot_skill", "pilot_experience", "story_era"
    )
    pairs = with_curated_labels(pairs, "character", "affiliation", "gift")
    return with_curated_labels(pairs, "pairing", "renown").select(
        "craft_id",
        F.col("people_id").alias("pilot_id"),
        "craft_name",
        F.col("name").alias("pilot_name"),
        decimal_number("birth_year", unit_letters=ascii_letters).alias("pilot_age"),
        "pilot_skill",
        "pilot_experience",
        "affiliation",
        (F.col("gift") != "None").alias("is_gifted"),
        classify_by_value(F.lower("craft_class"), CRAFT_ROLES, "Utility").alias(
            "craft_duty"
        ),
        (F.col("renown") == "Iconic").alias("is_iconic_pairing"),
        "story_era",
        "pilot_films",
        "craft_films",
    )


@table(stg_films, key=["film_id"])
def dim_film_traits(films: DataFrame) -> DataFrame:
    """One row per film, with its director, producer, opening crawl, era and importance."""
    return films.select(
        "film_id",
        F.col("title").alias("film_title"),
        "episode_id",
        "director",
        "producer",
        "release_date",
        translate("trilogy", ERAS, "Various").alias("era"),
        classify_by_value("trilogy", FILM_IMPORTANCE, "Extended Universe").alias(
            "film_importance"
        ),
        "opening_crawl",
    )


@table(stg_planets, stg_people, key=["people_id"])
def bridge_planet_residents(planets: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person whose homeworld id matches a planet."""
    residents = people.withColumnRenamed("homeworld_id", "planet_id")
    return join_dimension(
        residents, planets.select("planet_id", "planet_name"), "planet_id", how="inner"
    ).select(
        "planet_id",
        "people_id",
        surrogate_key("planet_id", "people_id").alias("planet_character_key"),
        "planet_name",
        F.col("name").alias("character_name"),
    )


@table(stg_planets, int_film_lists, key=["planet_id"])
def dim_planet_traits(planets: DataFrame, films: DataFrame) -> DataFrame:
    """One row per planet, with its measures, terrain category and narrative importance."""
    planets_with_counts = with_film_count(
        planets, unnest(films, "planet_ids", "planet_id"), "planet_id"
    )
    is_notable = (F.col("setting") == "Major Setting") | (
        F.col("film_count") >= NOTABLE_FILM_COUNT
    )
    return with_curated_labels(
        planets_with_counts, "planet", "region", "setting"
    ).select(
        "planet_id",
        "planet_name",
        "climate",
        "terrain",
        "gravity",
        *PLANET_MEASURES,
        classify_by_keyword(F.lower("terrain"), TERRAINS, "Mixed").alias(
            "terrain_class"
        ),
        (F.col("region") == "Core").alias("is_core_world"),
        "setting",
        is_notable.alias("is_notable"),
        classify_by_band("film_count", IMPORTANCE_BY_FILMS, "Minor").alias(
            "narrative_importance"
        ),
    )


@table(stg_species, int_film_lists, key=["species_id"])
def dim_species_traits(species: DataFrame, films: DataFrame) -> DataFrame:
    """One row per species, with its type, sentience and notability flag."""
    species_with_counts = with_film_count(
        species, unnest(films, "species_ids", "species_id"), "species_id"
    )
    return with_curated_labels(
        species_with_counts, "species", "renown", "gift_prevalence"
    ).select(
        "species_id",
        "species_name",
        "spoken_language",
        "average_height",
        "average_lifespan",
        classify_by_keyword(
            F.lower("classification"), SPECIES_TYPES, F.col("classification")
        ).alias("species_type"),
        classify_by_keyword(F.lower("designation"), SENTIENCE, "Non-sentient").alias(
            "sentience"
        ),
        (
            (F.col("renown") == "Notable") | (F.col("film_count") >= NOTABLE_FILM_COUNT)
        ).alias("is_notable"),
        "gift_prevalence",
    )


@table(stg_craft, key=["vehicle_id"])
def dim_vehicle_traits(craft: DataFrame) -> DataFrame:
    """One row per vehicle, with its terrain capability, affiliation and total capacity."""
    return with_curated_labels(
        filter_by_kind(craft, "vehicle"), "craft", "renown", "affiliation"
    ).select(
        F.col("craft_id").alias("vehicle_id"),
        "model",
        "manufacturer",
        F.col("craft_class").alias("vehicle_class"),
        "total_capacity",
        VEHICLE_TERRAINS.classify().alias("terrain_capability"),
        "affiliation",
        (F.col("renown") == "Iconic").alias("is_iconic"),
    )


@table(stg_craft, key=["starship_id"])
def fact_starship_profiles(craft: DataFrame) -> DataFrame:
    """One row per starship, with its role, its size, speed and cost categories, and three ratios.

    Undefined ratios default to 0.
    """

    def divide_or_zero(numerator: Column | str, denominator: str) -> Column:
        return or_zero(safe_divide(numerator, denominator))

    return with_curated_labels(
        filter_by_kind(craft, "starship"), "craft", "renown", "affiliation", "story_era"
    ).select(
        F.col("craft_id").alias("starship_id"),
        "model",
        "story_era",
        classify_by_keyword(
            F.lower("craft_class"), STARSHIP_ROLES, "Multi-purpose"
        ).alias("starship_role"),
        classify_by_band("length_m", STARSHIP_SIZES, "Unknown").alias("size_class"),
        classify_by_band("hyperdrive_rating", DRIVE_CLASSES, "Unknown").alias(
            "drive_class"
        ),
        classify_by_band("cost_in_credits", COST_CLASSES, "Unknown").alias(
            "cost_class"
        ),
        safe_add("crew", "passengers").alias("seats"),
        divide_or_zero("passengers", "crew").alias("passengers_per_crew"),
        divide_or_zero("cargo_capacity", "length_m").alias("cargo_per_metre"),
        divide_or_zero(F.lit(100), "hyperdrive_rating").alias("drive_performance"),
        "affiliation",
        (F.col("renown") == "Iconic").alias("is_iconic"),
    )


@table(stg_craft, stg_people, key=["craft_id"])
def dim_craft_manifests(craft: DataFrame, people: DataFrame) -> DataFrame:
    """One row per craft, with its pilot names, consumables and cargo capacity formatted for display."""
    pilots = unnest(craft, "pilot_ids", "people_id", "craft_id").join(
        people.select("people_id", "name"), "people_id"
    )
    pilots_by_craft = ordered_string_agg(
        pilots, "craft_id", "name", name="pilot_names", size="known_pilots"
    )
    return craft.join(pilots_by_craft, "craft_id", "left").select(
        "craft_id",
        "kind",
        or_zero("known_pilots").alias("pilot_count"),
        F.coalesce("pilot_names", F.lit("None")).alias("pilot_names"),
        null_if_placeholder("consumables").alias("consumables"),
        format_amount(F.col("exact_cargo"), "kg").alias("cargo_formatted"),
    )
