"""Registry of warehouse models."""

from __future__ import annotations

from collections.abc import Iterable

from lorehouse.plans import (
    card_sets,
    cards,
    conformed,
    craft,
    creature_types,
    creatures,
    game_traits,
    labels,
    saga,
    saga_links,
    saga_traits,
    type_ratings,
    wide,
)
from lorehouse.plans.model import Model, resolve_dependencies
from lorehouse.plans.staging import STAGING_VIEWS

# The star schemas and wide tables that every build includes.
MARTS = (
    saga_links.bridge_film_links,
    saga_links.bridge_character_species,
    saga_links.bridge_craft_pilots,
    saga_links.bridge_character_films,
    saga_links.bridge_film_planets,
    creatures.bridge_creature_moves,
    creatures.bridge_creature_abilities,
    saga.dim_saga_characters,
    saga.dim_films,
    saga.dim_planets,
    saga.dim_species,
    craft.dim_vehicles,
    creature_types.dim_creature_types,
    creatures.dim_abilities,
    creatures.dim_moves,
    cards.dim_cards,
    cards.dim_factions,
    conformed.dim_characters,
    conformed.dim_locations,
    craft.fact_starships,
    saga.fact_films,
    creatures.fact_creatures,
    creatures.fact_creature_stats,
    creature_types.fact_type_matchups,
    cards.fact_cards,
    cards.fact_card_power,
    conformed.fact_power_ratings,
    wide.obt_saga,
    wide.obt_creatures,
    wide.obt_all_universes,
)

# Models that supplement the marts: editorial classifications, curated labels and smaller card game dimensions.
TRAIT_MODELS = (
    labels.dim_entity_labels,
    saga_links.bridge_planet_settings,
    type_ratings.dim_type_ratings,
    saga_traits.fact_saga_characters,
    saga_traits.bridge_character_roles,
    saga_traits.bridge_pilot_profiles,
    saga_traits.bridge_planet_residents,
    saga_traits.dim_film_traits,
    saga_traits.dim_planet_traits,
    saga_traits.dim_species_traits,
    saga_traits.dim_vehicle_traits,
    saga_traits.fact_starship_profiles,
    saga_traits.dim_craft_manifests,
    game_traits.fact_move_ratings,
    game_traits.bridge_move_learning,
    game_traits.dim_ability_traits,
    game_traits.dim_type_traits,
    game_traits.fact_type_coverage,
    game_traits.fact_card_standing,
    game_traits.dim_faction_profiles,
    card_sets.dim_card_packs,
    card_sets.dim_card_cycles,
    card_sets.dim_card_types,
    card_sets.dim_card_subtypes,
)

MODELS = {
    model.name: model
    for model in (*STAGING_VIEWS, *resolve_dependencies(MARTS + TRAIT_MODELS))
}


def get_models(names: Iterable[str]) -> list[Model]:
    """Look up models by name."""
    names = list(names)
    if unknown := [name for name in names if name not in MODELS]:
        raise LookupError(f"unknown models: {', '.join(unknown)}")
    return [MODELS[name] for name in names]
