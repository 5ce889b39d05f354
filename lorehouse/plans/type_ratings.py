"""Manually maintained player ratings, defensive partners and display colours for each creature type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.rules import classify_by_value, translate
from lorehouse.plans.creatures import int_creatures
from lorehouse.plans.model import table

# Creature types grouped by rating (out of 10).
OFFENSIVE_RATINGS = {
    9: ("dune", "brawn", "ember"),
    8: ("frost", "spark", "crag", "gale", "charm", "shade", "dusk"),
    7: ("moss", "wyrm", "alloy", "tide", "mind"),
    5: ("venom", "swarm"),
    3: ("plain",),
}
DEFENSIVE_RATINGS = {
    10: ("alloy", "charm"),
    8: ("shade", "tide", "plain", "wyrm"),
    7: ("ember", "gale", "dusk", "venom", "dune"),
    5: ("spark", "brawn", "mind", "crag"),
    3: ("moss", "swarm", "frost"),
}
AVERAGE_RATING = 6

# Each type's display colour, and the types that cover its weaknesses.
TYPE_PROFILES = {
    "alloy": ("#8E9BA8", ("gale", "charm", "tide")),
    "brawn": ("#B5452F", ("dusk", "alloy")),
    "charm": ("#F2A1C7", ("alloy", "ember")),
    "crag": ("#9C8A55", ("moss", "gale")),
    "dune": ("#DDBB66", ("tide", "alloy")),
    "dusk": ("#4F4456", ("venom", "shade")),
    "ember": ("#EE6A2C", ("moss", "tide")),
    "frost": ("#9FDDE6", ("tide", "shade")),
    "gale": ("#A9B8F2", ("dune", "alloy")),
    "mind": ("#E85A94", ("brawn", "dusk")),
    "moss": ("#5FAE4B", ("ember", "alloy", "tide")),
    "plain": ("#B3AE98", ("shade", "charm")),
    "shade": ("#66549A", ("plain", "dusk")),
    "spark": ("#F4CE2A", ("gale", "moss")),
    "swarm": ("#9DB52E", ("tide", "alloy")),
    "tide": ("#3F86DE", ("moss", "dune", "wyrm")),
    "venom": ("#9A4BA6", ("dusk", "gale")),
    "wyrm": ("#5B44E0", ("alloy", "charm")),
}
NEUTRAL_COLOR = "#CCCCCC"


@table(int_creatures, key=["type_name"])
def dim_type_ratings(creatures: DataFrame) -> DataFrame:
    """One row per primary type, with its ratings, defensive partners and display colour."""
    colors = {name: color for name, (color, _) in TYPE_PROFILES.items()}
    partners = {
        name: F.lit(list(partner_types))
        for name, (_, partner_types) in TYPE_PROFILES.items()
    }
    types = (
        creatures.select(F.col("primary_type").alias("type_name")).distinct().dropna()
    )
    return types.select(
        "type_name",
        classify_by_value("type_name", OFFENSIVE_RATINGS, AVERAGE_RATING).alias(
            "offensive_rating"
        ),
        classify_by_value("type_name", DEFENSIVE_RATINGS, AVERAGE_RATING).alias(
            "defensive_rating"
        ),
        translate("type_name", partners, F.array()).alias("defensive_synergy"),
        translate("type_name", colors, NEUTRAL_COLOR).alias("type_color"),
    )
