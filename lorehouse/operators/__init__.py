"""Generic DataFrame transformations, independent of the three universes' domain logic."""
