"""Typed staging views over the raw tables. Unparseable values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero
from lorehouse.functions.arrays import find_first, sorted_distinct
from lorehouse.functions.documents import (
    json_field,
    json_flag,
    parse_distinct_ids,
    read_json,
    read_list,
)
from lorehouse.functions.links import extract_link_id
from lorehouse.functions.rules import classify_by_value, contains_any
from lorehouse.functions.text import lower_or_unknown
from lorehouse.functions.values import (
    decimal_number,
    parse_exact_decimal,
    instant,
    is_true,
    iso_date,
    parse_signed_integer,
    parse_boolean,
    whole_number,
)
from lorehouse.operators.merge import deduplicate
from lorehouse.plans.model import LOADED_AT, view

# Episode numbers by trilogy.
TRILOGIES = {
    "Prequel Trilogy": (1, 2, 3),
    "Original Trilogy": (4, 5, 6),
    "Sequel Trilogy": (7, 8, 9),
}

# Maps each entity type to the film column that lists its ids.
FILM_LIST_COLUMNS = {
    "character": "characters",
    "planet": "planets",
    "starship": "starships",
    "vehicle": "vehicles",
    "species": "species",
}
CRAFT_KINDS = ("starship", "vehicle")

# Numeric columns of each raw table, and the array fields of a creature type's damage relations.
CRAFT_MEASURES = (
    "cost_in_credits",
    "length_m",
    "cargo_capacity",
    "passengers",
    "crew",
    "hyperdrive_rating",
    "mglt",
)
PLANET_MEASURES = (
    "surface_water",
    "rotation_period",
    "orbital_period",
    "diameter",
    "population",
)
BATTLE_STATS = ("hp", "attack", "defense", "special_attack", "special_defense", "speed")
DAMAGE_LISTS = ("no_damage_to", "double_damage_to", "half_damage_to")
CARD_NUMERIC_COLUMNS = (
    "cost",
    "strength",
    "advancement_cost",
    "agenda_points",
    "memory_cost",
    "trash_cost",
    "faction_cost",
    "pack_position",
    "quantity",
    "deck_limit",
    "minimum_deck_size",
    "influence_limit",
    "base_link",
)


def _parse_integer_columns(*names: str) -> list[Column]:
    return [whole_number(name).alias(name) for name in names]


def _provenance_columns() -> list[Column | str]:
    return [
        instant("created").alias("created_at"),
        instant("edited").alias("edited_at"),
        "url",
    ]


@view("raw_people")
def stg_people(raw: DataFrame) -> DataFrame:
    """Stage saga characters, lowercasing their descriptive attributes."""
    return raw.select(
        F.col("id").alias("people_id"),
        "name",
        "birth_year",
        *[
            lower_or_unknown(name).alias(name)
            for name in ("hair_color", "skin_color", "eye_color", "gender")
        ],
        *_parse_integer_columns("height", "mass"),
        whole_number("homeworld").alias("homeworld_id"),
        *_provenance_columns(),
        F.col("gender").alias("raw_gender"),
    )


@view("raw_planets")
def stg_planets(raw: DataFrame) -> DataFrame:
    """Stage planets and derive their terrain flags."""
    return raw.select(
        F.col("id").alias("planet_id"),
        F.col("name").alias("planet_name"),
        *_parse_integer_columns(*PLANET_MEASURES),
        contains_any("terrain", "temperate").alias("is_temperate"),
        contains_any("terrain", "forest", "jungle", "grassland").alias(
            "has_vegetation"
        ),
        contains_any("terrain", "desert").alias("is_desert_world"),
        (
            contains_any("terrain", "ocean", "lake")
            | (whole_number("surface_water") == 100)
        ).alias("is_water_world"),
        "climate",
        "terrain",
        "gravity",
        *_provenance_columns(),
    )


@view("raw_species")
def stg_species(raw: DataFrame) -> DataFrame:
    """Stage species with their distinct member ids."""
    return raw.select(
        F.col("id").alias("species_id"),
        F.col("name").alias("species_name"),
        "classification",
        "designation",
        "skin_colors",
        "hair_colors",
        "eye_colors",
        "spoken_language",
        *_parse_integer_columns("average_lifespan", "average_height"),
        parse_distinct_ids(read_list("people")).alias("member_ids"),
        whole_number("homeworld").alias("homeworld_id"),
        *_provenance_columns(),
    )


@view("raw_films")
def stg_films(raw: DataFrame) -> DataFrame:
    """Stage films. For each id list, `*_count` holds its raw length and `*_ids` its distinct ids."""
    parsed = raw.withColumns(
        {name: read_list(name) for name in FILM_LIST_COLUMNS.values()}
    )
    return parsed.select(
        F.col("id").alias("film_id"),
        "title",
        *_parse_integer_columns("episode_id"),
        iso_date("release_date").alias("release_date"),
        *_provenance_columns(),
        *[
            F.size(name).cast("bigint").alias(f"{entity}_count")
            for entity, name in FILM_LIST_COLUMNS.items()
        ],
        classify_by_value(whole_number("episode_id"), TRILOGIES, "Anthology").alias(
            "trilogy"
        ),
        *[
            parse_distinct_ids(name).alias(f"{entity}_ids")
            for entity, name in FILM_LIST_COLUMNS.items()
        ],
        "director",
        "producer",
        "opening_crawl",
    )


@view("raw_craft")
def stg_craft(raw: DataFrame) -> DataFrame:
    """Stage starships and vehicles, whose numeric values may contain commas, decimals and a unit suffix."""
    parsed = raw.withColumns(
        {
            **{name: decimal_number(name) for name in CRAFT_MEASURES},
            **{name: read_list(name) for name in ("pilots", "films")},
            "exact_cost": parse_exact_decimal("cost_in_credits"),
            "exact_cargo": parse_exact_decimal("cargo_capacity"),
        }
    )
    return parsed.select(
        F.col("id").alias("craft_id"),
        "kind",
        F.col("name").alias("craft_name"),
        *CRAFT_MEASURES,
        decimal_number("max_atmosphering_speed", unit_letters="km").alias("max_speed"),
        (F.col("crew") + F.col("passengers")).alias("total_capacity"),
        F.size("pilots").cast("bigint").alias("pilot_count"),
        F.size("films").cast("bigint").alias("listed_films"),
        parse_distinct_ids("pilots").alias("pilot_ids"),
        parse_distinct_ids("films").alias("film_ids"),
        "exact_cost",
        "exact_cargo",
        "model",
        "manufacturer",
        "craft_class",
        "consumables",
        *_provenance_columns(),
    )


def _stat_sum(stats: Column) -> Column:
    """Sum the stat values, returning null on bigint overflow."""
    return F.aggregate(
        stats["value"],
        F.lit(0).cast("bigint"),
        lambda acc, value: F.try_add(acc, value),
    )


def _parse_ability(entry: Column) -> Column:
    return F.struct(
        entry["ability"]["name"].alias("ability_name"),
        json_flag(entry["is_hidden"]).alias("is_hidden"),
        whole_number(entry["slot"]).alias("slot_number"),
    )


def _parse_learned_move(entry: Column) -> Column:
    details = entry["version_group_details"]
    first_detail = F.get(details, 0)
    return F.struct(
        entry["move"]["name"].alias("move_name"),
        whole_number(extract_link_id(entry["move"]["url"], "creatures")).alias(
            "move_id"
        ),
        first_detail["move_learn_method"]["name"].alias("learn_method"),
        F.when(
            F.size(details) > 0, or_zero(whole_number(first_detail["level_learned_at"]))
        ).alias("level_learned_at"),
    )


@view("raw_creatures")
def stg_creatures(raw: DataFrame) -> DataFrame:
    """Stage creatures and parse their JSON columns. Missing battle stats are null."""
    name_schema = "struct<name:string>"
    details_schema = (
        f"array<struct<level_learned_at:string,move_learn_method:{name_schema}>>"
    )
    stats = F.transform(
        read_list("stats", f"struct<base_stat:string,stat:{name_schema}>"),
        lambda entry: F.struct(
            entry["stat"]["name"].alias("name"),
            whole_number(entry["base_stat"]).alias("value"),
        ),
    )
    parsed = raw.withColumns(
        {
            "types": read_list("types", f"struct<slot:string,type:{name_schema}>"),
            "stats": F.filter(stats, lambda stat: stat["value"].isNotNull()),
            "abilities": read_list(
                "abilities",
                f"struct<ability:{name_schema},is_hidden:variant,slot:string>",
            ),
            "moves": read_list(
                "moves",
                f"struct<move:struct<name:string,url:string>,version_group_details:{details_schema}>",
            ),
            "species": read_json(
                "species", "struct<url:string,is_legendary:variant,is_mythical:variant>"
            ),
        }
    )

    def get_type_name(slot: int) -> Column:
        return find_first("types", lambda entry: whole_number(entry["slot"]) == slot)[
            "type"
        ]["name"]

    def filter_stats(stat_name: str) -> Column:
        return F.filter(
            "stats", lambda entry: entry["name"] == stat_name.replace("_", "-")
        )

    has_stats = F.size("stats") > 0
    return parsed.select(
        F.col("id").alias("creature_id"),
        F.col("name").alias("creature_name"),
        parse_boolean("is_default").alias("is_default"),
        *_parse_integer_columns("height", "weight", "base_experience", "sort_order"),
        get_type_name(1).alias("primary_type"),
        get_type_name(2).alias("secondary_type"),
        sorted_distinct("types.type.name").alias("type_names"),
        *[
            F.array_max(filter_stats(stat)["value"]).alias(stat)
            for stat in BATTLE_STATS
        ],
        F.when(has_stats, _stat_sum(filter_stats("hp"))).alias("base_stat_hp"),
        F.when(has_stats, _stat_sum(F.col("stats"))).alias("total_base_stats"),
        whole_number(F.regexp_extract("species.url", "/generation/([0-9]+)/", 1)).alias(
            "generation_number"
        ),
        *[
            is_true(json_flag(F.col("species")[flag])).alias(flag)
            for flag in ("is_legendary", "is_mythical")
        ],
        F.transform("abilities", _parse_ability).alias("abilities"),
        F.transform("moves", _parse_learned_move).alias("moves"),
    )


@view("raw_moves")
def stg_moves(raw: DataFrame) -> DataFrame:
    """Stage moves with their first English effect text. Only `signed_priority` preserves negative priorities."""
    effects = read_list(
        "effect_entries", "struct<effect:string,language:struct<name:string>>"
    )
    generation = F.regexp_extract(
        json_field("generation", "url"), r"(?s)\A.*generation/([0-9]+)/", 1
    )
    return raw.withColumn("generation", generation).select(
        F.col("id").alias("move_id"),
        F.col("name").alias("move_name"),
        *_parse_integer_columns("power", "pp", "accuracy", "priority", "effect_chance"),
        json_field("move_type", "name").alias("move_type"),
        json_field("damage_class", "name").alias("damage_class"),
        whole_number("generation").alias("generation_id"),
        find_first(effects, lambda entry: entry["language"]["name"] == "en")[
            "effect"
        ].alias("effect_text"),
        parse_signed_integer("priority").alias("signed_priority"),
    )


@view("raw_items")
def stg_items(raw: DataFrame) -> DataFrame:
    """Stage the creature game's items with their category and attribute names."""
    return raw.select(
        F.col("id").alias("item_id"),
        F.col("name").alias("item_name"),
        *_parse_integer_columns("cost", "fling_power"),
        "rarity",
        whole_number("shop").alias("shop_id"),
        json_field("category", "name").alias("category_name"),
        sorted_distinct(read_list("attributes", "struct<name:string>")["name"]).alias(
            "attribute_names"
        ),
    )


@view("raw_cards")
def stg_cards(raw: DataFrame) -> DataFrame:
    """Stage cards, dropping rows with a null code."""
    return raw.filter(F.isnotnull("code")).select(
        F.col("id").alias("card_id"),
        F.col("code").alias("card_code"),
        F.col("title").alias("card_name"),
        "type_code",
        "faction_code",
        "side_code",
        "pack_code",
        "keywords",
        "card_text",
        "flavor",
        "uniqueness",
        *_parse_integer_columns(*CARD_NUMERIC_COLUMNS),
    )


@view("raw_packs")
def stg_packs(raw: DataFrame) -> DataFrame:
    """Stage card packs, keeping duplicate codes."""
    return raw.select(
        F.col("id").alias("pack_id"),
        F.col("code").alias("pack_code"),
        F.col("name").alias("pack_name"),
        "cycle_code",
        *_parse_integer_columns("cycle_position", "pack_size"),
        iso_date("date_release").alias("release_date"),
    )


@view("raw_lookups")
def stg_lookups(raw: DataFrame) -> DataFrame:
    """Stage the faction, card type and creature type lookup tables, keeping duplicate codes."""
    relation_fields = ",".join(
        f"{name}:array<struct<name:string>>" for name in DAMAGE_LISTS
    )
    parsed = raw.withColumn(
        "damage_relations", read_json("damage_relations", f"struct<{relation_fields}>")
    )
    return parsed.select(
        "endpoint",
        F.col("id").alias("lookup_id"),
        "code",
        "name",
        "side_code",
        parse_boolean("is_mini").alias("is_mini"),
        "color",
        *[
            sorted_distinct(f"damage_relations.{name}.name").alias(name)
            for name in DAMAGE_LISTS
        ],
    )


@view("raw_lookups")
def stg_code_tables(raw: DataFrame) -> DataFrame:
    """Stage the lookup tables with their values unparsed, dropping factions with a null code."""
    filtered = raw.filter((F.col("endpoint") != "factions") | F.isnotnull("code"))
    return filtered.withColumnsRenamed(
        {"id": "lookup_id", "name": "lookup_name"}
    ).select(
        "endpoint",
        "lookup_id",
        "code",
        "lookup_name",
        "side_code",
        "is_mini",
        "color",
        "damage_relations",
    )


def _stage_lookup_table(codes: DataFrame, endpoint: str, *columns: str) -> DataFrame:
    lookup = codes.filter(F.col("endpoint") == endpoint)
    return lookup.select(
        "lookup_id",
        "code",
        "lookup_name",
        *columns,
        F.current_timestamp().alias(LOADED_AT),
    )


@view(stg_code_tables)
def stg_factions(codes: DataFrame) -> DataFrame:
    """Stage the card game's factions with a load timestamp."""
    return _stage_lookup_table(codes, "factions", "side_code", "is_mini", "color")


@view(stg_code_tables)
def stg_creature_types(codes: DataFrame) -> DataFrame:
    """Stage creature types with their damage relations as JSON and a load timestamp."""
    return _stage_lookup_table(codes, "creature_types", "damage_relations")


def deduplicate_packs(packs: DataFrame) -> DataFrame:
    """Return one pack per non-null code, keeping the row with the lowest id."""
    return deduplicate(
        packs.filter(F.isnotnull("pack_code")), ["pack_code"], ["pack_id"]
    )


def get_lookup_table(lookups: DataFrame, endpoint: str) -> DataFrame:
    """Return the lookup table for `endpoint` with one row per non-null code, keeping the lowest id."""
    return deduplicate(
        lookups.filter((F.col("endpoint") == endpoint) & F.isnotnull("code")),
        ["code"],
        ["lookup_id"],
    )


STAGING_VIEWS = (
    stg_people,
    stg_planets,
    stg_species,
    stg_films,
    stg_craft,
    stg_creatures,
    stg_moves,
    stg_items,
    stg_cards,
    stg_packs,
    stg_lookups,
    stg_code_tables,
    stg_factions,
    stg_creature_types,
)
