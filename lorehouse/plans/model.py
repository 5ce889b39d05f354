"""Declare models and resolve them to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lorehouse.ingest.raw_views import read_source
from lorehouse.quality.runner import Check
from lorehouse.sources.store import TableStore

# Load timestamp column added to materialized models.
LOADED_AT = "_loaded_at"

Transform = Callable[..., DataFrame]


@dataclass(frozen=True, eq=False)
class Model:
    """A DataFrame transformation and the raw tables or upstream models it depends on.

    A build materializes `stored` models as tables, which must pass their `checks` to be published.
    Other models are views, which Spark inlines into downstream query plans.
    """

    name: str
    transform: Transform
    inputs: Sequence[Model | str]
    stored: bool = True
    key: Sequence[str] = ()
    checks: Sequence[Check] = ()

    def __call__(self, *dfs: DataFrame, **options) -> DataFrame:
        return self.transform(*dfs, **options)

    def description(self) -> dict[str, object]:
        """Return the model's data dictionary entry."""
        return {
            "model": self.name,
            "stored": self.stored,
            "key": list(self.key),
            "inputs": [
                source if isinstance(source, str) else source.name
                for source in self.inputs
            ],
            "purpose": (self.transform.__doc__ or "").partition("\n")[0],
        }

    def stored_inputs(self) -> list[Model]:
        """Return the materialized models that this model reads, directly or through views."""
        dependencies = []
        for source in self.inputs:
            if isinstance(source, Model):
                dependencies += [source] if source.stored else source.stored_inputs()
        return list(dict.fromkeys(dependencies))

    def raw_inputs(self) -> set[str]:
        """Return the names of the raw tables that this model reads, directly or through upstream models."""
        return set().union(
            *[
                {source} if isinstance(source, str) else source.raw_inputs()
                for source in self.inputs
            ]
        )


def view(*inputs: Model | str) -> Callable[[Transform], Model]:
    """Declare a function as a view over the inputs."""
    return lambda transform: Model(transform.__name__, transform, inputs, stored=False)


def table(
    *inputs: Model | str, key: Sequence[str], checks: Sequence[Check] = ()
) -> Callable[[Transform], Model]:
    """Declare a function as a materialized table with one row per `key`."""
    return lambda transform: Model(
        transform.__name__, transform, inputs, key=key, checks=checks
    )


def resolve_dependencies(models: Iterable[Model]) -> list[Model]:
    """Return the models and all their materialized dependencies in topological order."""
    ordered_models: list[Model] = []
    for model in models:
        ordered_models += [*resolve_dependencies(model.stored_inputs()), model]
    return list(dict.fromkeys(ordered_models))


class Frames:
    """Resolve raw tables and models to DataFrames.

    Materialized models are read from the store if one is given; otherwise everything is computed from raw tables.
    Each DataFrame is resolved once and reused, so all jobs in a build see the same files.
    """

    def __init__(
        self, spark: SparkSession, raw_dir: str, store: TableStore | None = None
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.store = store
        self._known: dict[Model | str, DataFrame] = {}
        self._locks: dict[Model | str, Lock] = {}

    def __getitem__(self, source: Model | str) -> DataFrame:
        with self._locks.setdefault(source, Lock()):
            if source not in self._known:
                self._known[source] = self._declare(source)
            return self._known[source]

    def _declare(self, source: Model | str) -> DataFrame:
        if isinstance(source, str):
            return read_source(self.spark, self.raw_dir, source)
        if source.stored and self.store:
            return self.store.read(source.name).drop(LOADED_AT)
        return self.compute(source)

    def compute(self, model: Model) -> DataFrame:
        """Resolve a model's inputs and apply its transformation."""
        return model(*[self[source] for source in model.inputs])


def compute_from_raw(model: Model, spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute a model directly from the raw tables."""
    return Frames(spark, raw_dir)[model]
