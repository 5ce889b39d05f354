"""Declarative checks for the staging tables and marts, plus custom operational checks that run on a schedule."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.rules import first_match, translate
from lorehouse.functions.text import is_blank
from lorehouse.operators.reshape import union_by_name
from lorehouse.plans.catalog import MODELS
from lorehouse.plans.model import Frames, Model
from lorehouse.plans.staging import CRAFT_KINDS, stg_films, stg_people
from lorehouse.quality.rules import (
    AcceptedValues,
    EqualRowCount,
    ForbiddenValues,
    Holds,
    InRange,
    NotNull,
    Relationship,
    SameCardinality,
    Unique,
)
from lorehouse.quality.runner import (
    Check,
    CheckResult,
    report,
    run_checks,
    write_summary,
)
from lorehouse.sources.scratch import materialize_measured
from lorehouse.sources.tables import KEYED_RAW_TABLES

# Staging table constraints that the marts depend on.
STAGING_CHECKS = (
    Check("people_name", "stg_people", NotNull("name"), tags=["saga"]),
    Check(
        "planet_water",
        "stg_planets",
        InRange("surface_water", highest=100),
        "warn",
        tags=["saga"],
    ),
    Check("film_release", "stg_films", NotNull("release_date"), tags=["saga"]),
    Check(
        "film_episode",
        "stg_films",
        Holds("episode_id IS NOT NULL AND episode_id BETWEEN 1 AND 9"),
        tags=["saga"],
    ),
    Check(
        "creature_name", "stg_creatures", NotNull("creature_name"), tags=["creatures"]
    ),
    Check(
        "creature_weight",
        "stg_creatures",
        InRange("weight", 0, inclusive=False),
        "warn",
        tags=["creatures"],
    ),
    Check(
        "move_accuracy",
        "stg_moves",
        InRange("accuracy", highest=100),
        "warn",
        tags=["creatures"],
    ),
    Check("move_pp", "stg_moves", InRange("pp", 1, 40), "warn", tags=["creatures"]),
    Check(
        "move_power",
        "stg_moves",
        InRange("power", highest=250),
        "warn",
        tags=["creatures"],
    ),
    Check("card_title", "stg_cards", NotNull("card_name"), tags=["cards"]),
    Check("card_faction", "stg_cards", NotNull("faction_code"), tags=["cards"]),
    Check(
        "card_side",
        "stg_cards",
        AcceptedValues("side_code", ["corp", "runner"]),
        tags=["cards"],
    ),
    Check(
        "agenda_points",
        "stg_cards",
        NotNull("agenda_points"),
        where="type_code = 'agenda'",
        tags=["cards"],
    ),
    Check(
        "runner_agenda",
        "stg_cards",
        ForbiddenValues("side_code", ["runner"]),
        where="type_code = 'agenda'",
        tags=["cards"],
    ),
    Check(
        "ice_strength",
        "stg_cards",
        NotNull("strength"),
        "warn",
        where="type_code = 'ice'",
        tags=["cards"],
    ),
    Check(
        "agenda_pair",
        "stg_cards",
        Holds("(advancement_cost IS NULL) = (agenda_points IS NULL)"),
        "warn",
        tags=["cards"],
    ),
    Check("pack_code", "stg_packs", Unique(["pack_code"]), tags=["cards"]),
)

# Source data contracts: non-null names, valid codes and in-range values.
SOURCE_CHECKS = (
    Check("planet_name", "stg_planets", NotNull("planet_name"), tags=["saga"]),
    Check("species_name", "stg_species", NotNull("species_name"), tags=["saga"]),
    Check("craft_name", "stg_craft", NotNull("craft_name"), tags=["saga"]),
    Check(
        "craft_kind", "stg_craft", AcceptedValues("kind", CRAFT_KINDS), tags=["saga"]
    ),
    Check("film_title", "stg_films", NotNull("title"), tags=["saga"]),
    Check("move_name", "stg_moves", NotNull("move_name"), tags=["creatures"]),
    Check(
        "move_effect_chance",
        "stg_moves",
        InRange("effect_chance", 0, 100),
        "warn",
        tags=["creatures"],
    ),
    Check(
        "move_priority",
        "stg_moves",
        InRange("signed_priority", -7, 5),
        "warn",
        tags=["creatures"],
    ),
    Check("card_type", "stg_cards", NotNull("type_code"), tags=["cards"]),
    Check(
        "agenda_range",
        "stg_cards",
        InRange("agenda_points", 0, 3),
        "warn",
        tags=["cards"],
    ),
    Check("pack_name", "stg_packs", NotNull("pack_name"), tags=["cards"]),
    Check("pack_cycle", "stg_packs", NotNull("cycle_code"), tags=["cards"]),
    Check("lookup_code", "stg_lookups", NotNull("code")),
    Check("lookup_code_unique", "stg_lookups", Unique(["endpoint", "code"])),
    *[
        Check(f"{name}_id_unique", name, Unique(["id"]), tags=["keys"])
        for name in KEYED_RAW_TABLES
    ],
)

# Mart consistency checks: fact-to-dimension referential integrity, row completeness and count reconciliation.
MART_CHECKS = (
    Check("character_key", "dim_characters", Unique(["character_key"]), "warn"),
    Check("character_name", "dim_characters", NotNull("character_name"), "warn"),
    Check(
        "rated_character",
        "fact_power_ratings",
        Relationship("character_key", "dim_characters", "character_key"),
    ),
    Check(
        "ratings_per_universe",
        "fact_power_ratings",
        SameCardinality("universe", "dim_characters", "universe"),
    ),
    Check("all_films_listed", "dim_films", EqualRowCount("raw_films"), tags=["saga"]),
    Check("film_year", "dim_films", NotNull("release_year"), "warn", tags=["saga"]),
    Check(
        "linked_film",
        "bridge_film_links",
        Relationship("film_id", "dim_films", "film_id"),
        tags=["saga"],
    ),
    Check(
        "known_primary_type",
        "fact_creatures",
        Relationship("primary_type_key", "dim_creature_types", "type_key"),
        where="primary_type IS NOT NULL",
        tags=["creatures"],
    ),
    Check(
        "known_pack",
        "dim_cards",
        Relationship("pack_code", "dim_card_packs", "pack_code"),
        "warn",
        tags=["cards"],
    ),
    Check(
        "pack_has_cards",
        "dim_card_packs",
        Holds("card_count > 0"),
        "warn",
        tags=["cards"],
    ),
    Check(
        "cycle_has_cards",
        "dim_card_cycles",
        Holds("card_count > 0"),
        "warn",
        tags=["cards"],
    ),
    Check(
        "type_side",
        "dim_card_types",
        AcceptedValues("side_code", ["corp", "runner"]),
        "warn",
        tags=["cards"],
    ),
    Check(
        "subtype_sum",
        "dim_card_subtypes",
        Holds("card_count = corp_count + runner_count"),
        "warn",
        tags=["cards"],
    ),
)

# Severities and thresholds for the scheduled operational checks.
OPERATIONAL_SEVERITIES = {
    "character_quality": "error",
    "height_limit": "error",
    "film_freshness": "warn",
}
HEIGHT_LIMIT_CM = 300
FRESHNESS_LIMIT_YEARS = 10


def build_key_checks(models: Iterable[Model]) -> list[Check]:
    """Build a uniqueness check on each model's declared key."""
    return [
        Check(f"{model.name}_key_unique", model.name, Unique(model.key), tags=["keys"])
        for model in models
    ]


def get_checks_for_models(stored_models: Sequence[str]) -> list[Check]:
    """Return the key checks for the stored models, plus the mart checks that depend on no other model."""
    runnable_checks = [
        check
        for check in MART_CHECKS
        if all(name in stored_models or name not in MODELS for name in check.tables())
    ]
    return [
        *build_key_checks(MODELS[name] for name in stored_models if name in MODELS),
        *runnable_checks,
    ]


def run_suite(
    resolver: Frames, summary_dir: str, checks: Sequence[Check] = STAGING_CHECKS
) -> list[CheckResult]:
    """Run the checks against the models and raw tables they reference, and write the JSON summary."""
    results = run_checks(
        resolver.spark, checks, lambda name: resolver[MODELS.get(name, name)]
    )
    write_summary(resolver.spark, results, summary_dir)
    return results


def character_failure_conditions() -> list[tuple[Column, str]]:
    """Return (failure condition, message) pairs for a person's typed `name`, `height` and `mass`, most severe first."""
    return [
        (F.isnull("name"), "Missing name"),
        (F.isnull("height"), "Missing height"),
        (is_blank("name"), "Empty name"),
        (F.col("mass") == 0, "Invalid mass"),
        (F.col("height") == 0, "Invalid height"),
    ]


def find_operational_failures(
    people: DataFrame, films: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per failure of the character quality, height limit and film freshness checks."""
    people_checks_df = people.select(
        F.col("people_id").alias("entity_id"),
        first_match(character_failure_conditions()).alias("character_quality"),
        F.when(F.col("height") > HEIGHT_LIMIT_CM, "Too tall").alias("height_limit"),
    )
    latest_film = (
        films.select("film_id", "release_date")
        .orderBy(F.desc_nulls_last("release_date"), "film_id")
        .limit(1)
    )
    is_stale = F.col("release_date") < F.add_months(
        F.lit(as_of), -12 * FRESHNESS_LIMIT_YEARS
    )
    freshness_df = latest_film.select(
        F.col("film_id").alias("entity_id"),
        F.when(is_stale, "Stale").alias("film_freshness"),
    )
    findings_df = union_by_name(
        df.unpivot("entity_id", None, "check_name", "finding")
        for df in (people_checks_df, freshness_df)
    )
    severity = translate("check_name", OPERATIONAL_SEVERITIES).alias("severity")
    return findings_df.filter(F.isnotnull("finding")).select(
        "check_name", "entity_id", severity, "finding"
    )


def run_operational(
    spark: SparkSession, raw_dir: str, summary_dir: str, as_of: date
) -> tuple[DataFrame, list[CheckResult]]:
    """Run the operational checks, write the JSON summary, and return the failing rows and check results."""
    resolver = Frames(spark, raw_dir)
    failures_df, failure_counts = materialize_measured(
        find_operational_failures(resolver[stg_people], resolver[stg_films], as_of),
        **{
            name: F.count_if(F.col("check_name") == name)
            for name in OPERATIONAL_SEVERITIES
        },
    )
    results = [
        CheckResult.of(name, severity, failure_counts[name])
        for name, severity in OPERATIONAL_SEVERITIES.items()
    ]
    write_summary(spark, report(results), summary_dir)
    return failures_df, results
