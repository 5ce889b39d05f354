"""Jobs that incrementally update tables from the landing stream.

A response may be duplicated or arrive days late and must still count exactly once, so the jobs
set no watermark. Three of them deduplicate against their output tables. The monitor stores only counts,
so it keeps one narrow row per response in Spark's state store, which the session configures to be
on disk (RocksDB). Writes are idempotent: replaying a batch after a crash changes no table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lorehouse.functions.rules import first_match
from lorehouse.functions.values import whole_number
from lorehouse.ingest.loader import load_responses, read_current_records
from lorehouse.ingest.records import get_latest_records, records, select_record_versions
from lorehouse.ingest.saga import person_fields
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.reshape import union_by_name
from lorehouse.quality.suite import character_failure_conditions
from lorehouse.sources.scratch import materialize
from lorehouse.sources.store import TableStore
from lorehouse.streaming.copies import deduplicate_stream
from lorehouse.streaming.rolling import IncrementalTable

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
RECORD_KEY = ["response_id", "place"]


class LandingJob(ABC):
    """Base class for streaming landed responses into tables. The checkpoint is stored alongside the tables."""

    name: str

    def __init__(self, store: TableStore):
        self.store = store

    def transform(self, responses: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return responses

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one transformed micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of the batches processed so far."""

    def start(self, responses: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query with the given Spark trigger, resuming from its checkpoint."""
        return (
            self.transform(responses)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option(
                "checkpointLocation",
                self.store.folder.path_of(f"_progress/{self.name}"),
            )
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, responses: DataFrame) -> None:
        """Process all files that have landed since the last run, then stop."""
        self.start(responses, availableNow=True).awaitTermination()


class RawLoad(LandingJob):
    """Run the batch loader on each micro-batch."""

    name = "raw_load"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_responses(batch_df, self.store)

    def result(self) -> DataFrame:
        return read_current_records(self.store)


class PeopleUpsert(LandingJob):
    """Upsert the latest record for each person. A late record from an older pull never replaces a newer one.

    Duplicates do not affect which record is the latest, so this job needs no streaming state.
    """

    name = "people_upsert"

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.people = IncrementalTable(
            store, "streamed_people", lambda df: get_latest_records(df, "id")
        )

    def transform(self, responses: DataFrame) -> DataFrame:
        return select_record_versions(
            records(responses, "saga", "people"), *person_fields()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.people.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.people.read().drop("place")


class LandingMonitor(LandingJob):
    """Count responses, failures and late arrivals per UTC hour and endpoint. Each batch adds only new responses."""

    name = "landing_monitor"

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.counts = IncrementalTable(store, "hourly_landings", self._hourly_sums)

    def transform(self, responses: DataFrame) -> DataFrame:
        metadata_columns = [
            "response_id",
            "api_source",
            "endpoint",
            "http_status",
            "fetched_at",
            "landed_at",
        ]
        return deduplicate_stream(responses.select(*metadata_columns)).select(
            F.window("fetched_at", "1 hour")["start"].alias("hour_start"),
            "api_source",
            "endpoint",
            F.lit(1).alias("responses"),
            (~F.col("http_status").eqNullSafe(200)).cast("int").alias("failed"),
            (F.col("landed_at") > F.col("fetched_at") + F.expr(LATE_ARRIVAL_THRESHOLD))
            .cast("int")
            .alias("late"),
            F.col("landed_at").alias("last_landed_at"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _hourly_sums(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", "api_source", "endpoint").agg(
            *[F.sum(name).alias(name) for name in ("responses", "failed", "late")],
            F.max("last_landed_at").alias("last_landed_at"),
        )


class CharacterChecks(LandingJob):
    """Validate each landed person record and write it exactly once to the valid or quarantine table.

    The job has no streaming state: a record is a duplicate if either table already contains its `RECORD_KEY`.
    """

    name = "character_checks"

    def __init__(self, store: TableStore, planets: DataFrame):
        super().__init__(store)
        self.homeworlds = planets.select(
            F.col("id").alias("homeworld"), F.lit(True).alias("homeworld_exists")
        )
        self.valid = IncrementalTable(store, "valid_characters")
        self.quarantine = IncrementalTable(store, "quarantined_characters")

    def transform(self, responses: DataFrame) -> DataFrame:
        return (
            records(responses, "saga", "people")
            .select(*RECORD_KEY, "pull_no", "fetched_at", "id", *person_fields())
            .withColumns(
                {name: whole_number(name) for name in ("height", "mass", "homeworld")}
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        unknown_homeworld = F.isnotnull("homeworld") & F.isnull("homeworld_exists")
        rules = [
            (F.isnull("id"), "Missing id"),
            *character_failure_conditions(),
            (unknown_homeworld, "Unknown homeworld"),
        ]
        validated_df = materialize(
            join_dimension(self._unseen(batch_df), self.homeworlds, "homeworld")
            .withColumn("validation_status", first_match(rules, "Valid"))
            .drop("homeworld_exists")
        )
        is_valid = F.col("validation_status") == "Valid"
        self.valid.add(validated_df.filter(is_valid), batch_id)
        self.quarantine.add(validated_df.filter(~is_valid), batch_id)

    def result(self) -> DataFrame:
        validated_df = union_by_name([self.valid.read(), self.quarantine.read()])
        return validated_df.groupBy("pull_no", "validation_status").agg(
            F.count("*").alias("record_count")
        )

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop records already stored, scanning only the batch's `response_id` range."""
        # The streaming query's session may have AQE disabled, but the joins need it to handle skewed keys.
        new_df = materialize(
            batch_df.dropDuplicates(RECORD_KEY), session=self.store.spark
        )
        min_id, max_id = new_df.agg(F.min("response_id"), F.max("response_id")).first()
        for table in (self.valid, self.quarantine):
            if self.store.current(table.name):
                existing_df = table.read().filter(
                    F.col("response_id").between(min_id, max_id)
                )
                new_df = new_df.join(existing_df, RECORD_KEY, "left_anti")
        return new_df
