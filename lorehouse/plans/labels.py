"""Manually curated entity labels that are not available in the source data.

Editors maintain the rules in a CSV file, one per line, and the first matching rule applies. A rule tests
whether a `column` `is` or `contains` one of its `terms` (case-insensitive); a line without a column sets
the label's default. Rules compile to column expressions, so labelling does not require a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.rules import Contains, OneOf, RuleList
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.reshape import union_by_name, unnest
from lorehouse.plans.creatures import int_creatures
from lorehouse.plans.model import table
from lorehouse.plans.staging import (
    get_lookup_table,
    deduplicate_packs,
    stg_cards,
    stg_craft,
    stg_lookups,
    stg_moves,
    stg_packs,
    stg_people,
)
from lorehouse.sources.files import read_settings

LABEL_FILE_CONFIG_KEY = "spark.lorehouse.curatedLabels"

# Craft classes whose pilots are considered military-trained.
WARSHIP_CLASSES = ("starfighter", "assault ship", "bomber", "interceptor", "cruiser")

_CONDITION_TYPES = {"is": OneOf, "contains": Contains}


@dataclass(frozen=True)
class LabelRules:
    """Rule lists keyed by entity type and label name."""

    rule_lists: Mapping[tuple[str, str], RuleList]

    @classmethod
    def from_lines(cls, lines: Iterable[Mapping[str, str]]) -> LabelRules:
        """Parse the lines of a label file into rule lists, preserving their order."""
        rules_by_key: dict[tuple[str, str], list[tuple]] = {}
        defaults = {}
        for line in lines:
            key = line["entity"], line["label"]
            rules_by_key.setdefault(key, [])
            if not line["column"]:
                defaults[key] = line["value"]
            elif line["test"] in _CONDITION_TYPES:
                rules_by_key[key].append(
                    (
                        line["value"],
                        _CONDITION_TYPES[line["test"]](
                            line["column"], line["terms"].split("|")
                        ),
                    )
                )
            else:
                raise ValueError(
                    f"a label's test must be one of {list(_CONDITION_TYPES)}, not {line['test']!r}"
                )
        return cls(
            {
                key: RuleList(rules, defaults.get(key))
                for key, rules in rules_by_key.items()
            }
        )

    @classmethod
    def of(cls, spark: SparkSession) -> LabelRules:
        """Load rules from the file set in `spark.lorehouse.curatedLabels`, defaulting to the packaged file."""
        custom_path = spark.conf.get(LABEL_FILE_CONFIG_KEY, None)
        return cls.from_lines(
            read_settings(spark, custom_path, "plans/curated_labels.csv")
        )

    def label(self, entity_type: str, label_name: str) -> Column:
        """Return the column expression for a label, or a null column if the label is not defined."""
        return (
            self.rule_lists.get((entity_type, label_name), RuleList([]))
            .classify()
            .cast("string")
            .alias(label_name)
        )

    def all_labels(
        self, df: DataFrame, entity_type: str, id_col: str, name_col: str
    ) -> DataFrame:
        """Return one row per entity and label, flagging whether the value came from a rule or the default."""
        label_structs = [
            F.struct(
                F.lit(label_name).alias("label_name"),
                RuleList(rule_list.rules).classify().cast("string").alias("matched"),
                F.lit(rule_list.default).cast("string").alias("default"),
            )
            for (rule_entity_type, label_name), rule_list in self.rule_lists.items()
            if rule_entity_type == entity_type
        ]
        label_array = F.array(*label_structs).cast(
            "array<struct<label_name:string,matched:string,default:string>>"
        )
        entity_cols = [
            F.col(id_col).cast("string").alias("entity_id"),
            F.col(name_col).alias("entity_name"),
        ]
        return df.select(*entity_cols, F.inline(label_array)).select(
            F.lit(entity_type).alias("entity_type"),
            "entity_id",
            "entity_name",
            "label_name",
            F.coalesce("matched", "default").alias("label_value"),
            F.isnotnull("matched").alias("is_curated"),
        )


def is_warship() -> Column:
    """Return whether a craft's class is in `WARSHIP_CLASSES`."""
    return OneOf("craft_class", WARSHIP_CLASSES).holds()


def with_curated_labels(
    df: DataFrame, entity_type: str, *label_names: str
) -> DataFrame:
    """Add curated label columns for an entity type, using the rules configured for the session."""
    label_rules = LabelRules.of(df.sparkSession)
    return df.select(
        "*", *[label_rules.label(entity_type, label_name) for label_name in label_names]
    )


@table(
    stg_people,
    stg_craft,
    int_creatures,
    stg_moves,
    stg_cards,
    stg_packs,
    stg_lookups,
    key=["entity_type", "entity_id", "label_name"],
)
def dim_entity_labels(
    people: DataFrame,
    craft: DataFrame,
    creatures: DataFrame,
    moves: DataFrame,
    cards: DataFrame,
    packs: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """One row per label for each character, pilot, craft, ability, move, creature type, faction and card."""
    craft_pilots = unnest(
        craft, "pilot_ids", "people_id", is_warship().alias("warship")
    )
    pilots = people.join(
        craft_pilots.groupBy("people_id").agg(
            F.bool_or("warship").alias("flies_warship")
        ),
        "people_id",
    )
    abilities = unnest(creatures, "abilities.ability_name", "name").select(
        F.lower("name").alias("ability_name")
    )
    pack_cycles = deduplicate_packs(packs).select("pack_code", "cycle_code")
    entity_specs = [
        (people, "character", "people_id", "name"),
        (pilots, "pilot", "people_id", "name"),
        (craft, "craft", "craft_id", "craft_name"),
        (abilities.distinct(), "ability", "ability_name", "ability_name"),
        (moves, "move", "move_id", "move_name"),
        (get_lookup_table(lookups, "creature_types"), "creature_type", "code", "name"),
        (get_lookup_table(lookups, "factions"), "faction", "code", "name"),
        (
            join_dimension(cards, pack_cycles, "pack_code"),
            "card",
            "card_id",
            "card_name",
        ),
    ]
    label_rules = LabelRules.of(people.sparkSession)
    return union_by_name(label_rules.all_labels(*spec) for spec in entity_specs)
