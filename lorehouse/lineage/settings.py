"""Audit configuration: layer naming conventions and rule thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Default layer for each model name prefix and each folder.
DEFAULT_PREFIXES = {
    "base_": "base",
    "stg_": "staging",
    "int_": "intermediate",
    "fct_": "marts",
    "dim_": "marts",
    "rpt_": "other",
}
DEFAULT_FOLDERS = {
    "base": "base",
    "staging": "staging",
    "intermediate": "intermediate",
    "marts": "marts",
}

# Maximum traversal depth in edges (eight edges span nine nodes).
MAX_DISTANCE = 8


@dataclass(frozen=True)
class Layers:
    """Mappings from model name prefixes and folders to layers."""

    prefixes: Mapping[str, str] = field(default_factory=DEFAULT_PREFIXES.copy)
    folders: Mapping[str, str] = field(default_factory=DEFAULT_FOLDERS.copy)


@dataclass(frozen=True)
class Thresholds:
    """Minimum neighbour count or view chain length that triggers a finding."""

    source_fanout: int = 2
    multiple_sources_joined: int = 2
    too_many_joins: int = 7
    leaf_fanout: int = 3
    view_chain: int = 5
