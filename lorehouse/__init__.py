"""A Spark warehouse for three fictional universes: a film saga, a creature game and a card game."""

__version__ = "0.1.0"
