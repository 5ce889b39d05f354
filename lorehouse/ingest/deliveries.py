"""Parse landed responses once and split their records into one batch per raw table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lorehouse.functions.documents import json_string
from lorehouse.functions.links import (
    API_ROOTS,
    extract_link_ids,
    extract_link_id,
    replace_links_with_ids,
)
from lorehouse.functions.rules import first_match
from lorehouse.ingest.ids import with_generated_ids
from lorehouse.ingest.records import (
    is_nested,
    get_latest_records,
    untag_value,
    extract_tagged_records,
    table_name,
)
from lorehouse.operators.reshape import union_by_name
from lorehouse.sources.scratch import materialize
from lorehouse.sources.tables import JSON_COLUMNS, repartition_small_input

# The source whose records get generated ids when a pull has no numeric ids.
GENERATED_ID_SOURCE = "cards"

# Per source, the fields that hold a record's own URL. These are not replaced with ids.
SELF_URL_FIELDS = {"saga": ("url",)}

# Per table, the fields that are always stored as an array of ids, even if it is empty.
LINK_ARRAY_FIELDS = {"saga_films": JSON_COLUMNS["raw_films"]}

# `_id_origin` is null for source-provided ids. For a generated id it records what the id was derived
# from, so it cannot overwrite a source id and two codes with colliding ids are both retained.
ROW_KEY = ("id", "_id_origin")

# Tables with more fields than this are rejected, since that suggests data is being used as field names.
MOST_FIELDS = 10_000


class TooManyFields(ValueError):
    """Raised when a table's records have more fields than the column limit allows."""


@dataclass(frozen=True)
class RawColumn:
    """A raw table column, its source field, and the pulls that contained the field."""

    field: str
    name: str
    is_json: bool
    pulls: list[int]


@dataclass(frozen=True)
class TableBatch:
    """The records for one table in a single load.

    `records` have ids, come from `pulls` and require `columns`. The `unnumbered` records, from
    `unnumbered_pulls`, are only loaded if their pull has no numeric ids at all.
    """

    source: str
    table: str
    records: DataFrame
    record_count: int
    columns: list[RawColumn]
    pulls: frozenset[int]
    unnumbered: DataFrame
    unnumbered_pulls: frozenset[int]

    def with_generated(self, unnumbered: DataFrame) -> TableBatch:
        """Add the given records with generated ids. The input must contain complete, deduplicated pulls."""
        generated_df = materialize(with_generated_ids(unnumbered))
        field_usage = _collect_field_usage(generated_df)
        return replace(
            self,
            records=union_by_name([self.records, generated_df]),
            record_count=self.record_count
            + sum(row.leads_records for row in field_usage),
            columns=evolve_schema(
                self.columns, _infer_columns(self.table, field_usage)
            ),
        )

    def rows(
        self,
        columns: Sequence[RawColumn],
        *extra_columns: Column,
        quote_json: bool = False,
        whole_fields: Collection[str] = (),
    ) -> DataFrame:
        """Select each record's row key, `columns` as strings, and any `extra_columns`.

        Links are replaced with ids, except in `whole_fields`. With `quote_json`, scalar values in
        JSON columns are encoded as JSON strings.
        """
        if len(columns) > MOST_FIELDS:
            raise TooManyFields(
                f"{self.table} would have more than {MOST_FIELDS} fields"
            )
        quoted_fields = [
            column.field for column in columns if column.is_json and quote_json
        ]

        def serialize_value(field: Column, value: Column) -> Column:
            text = self._with_short_links(field, value, whole_fields)
            return F.when(
                ~is_nested(value) & field.isin(quoted_fields), json_string(text)
            ).otherwise(text)

        fields = F.col("fields")
        array_fields = LINK_ARRAY_FIELDS.get(self.table, ())

        def get_field_value(field: str) -> Column:
            return (
                F.to_json(extract_link_ids(field, self.source))
                if field in array_fields
                else fields[field]
            )

        array_columns = {
            name: F.when(is_nested(fields[name]), untag_value(fields[name]))
            for name in array_fields
        }
        serialized_df = self.records.withColumns(
            {**array_columns, "fields": F.transform_values(fields, serialize_value)}
        )
        return serialized_df.select(
            *ROW_KEY,
            *[get_field_value(column.field).alias(column.name) for column in columns],
            *extra_columns,
        )

    def _with_short_links(
        self, field: Column, value: Column, whole_fields: Collection[str]
    ) -> Column:
        text = untag_value(value)
        if self.source not in API_ROOTS:
            return text
        excluded_fields = [
            *whole_fields,
            *SELF_URL_FIELDS.get(self.source, ()),
            *LINK_ARRAY_FIELDS.get(self.table, ()),
        ]
        keep_original = (
            ~value.contains(API_ROOTS[self.source])
            | field.isin(excluded_fields)
            | value.startswith("{")
        )
        cases = [
            (keep_original, text),
            (is_nested(value), replace_links_with_ids(text, self.source)),
        ]
        return first_match(cases, extract_link_id(text, self.source))


def deliveries(
    responses: DataFrame, source: str | None = None, per_pull: bool = True
) -> list[TableBatch]:
    """Return one batch per table that has records, keeping the first record for each id and pull.

    If `per_pull` is false, only the latest pull is kept for each id.
    """
    staged_df = materialize(
        _deduplicate_records(responses, source, per_pull), partition_by="table_name"
    )
    usage_by_table: dict[tuple[str, str], dict[bool, list[Row]]] = defaultdict(
        lambda: {True: [], False: []}
    )
    for row in _collect_field_usage(staged_df):
        usage_by_table[row.api_source, row.table_name][row.has_ids].append(row)

    def build_batch(api_source: str, table: str) -> TableBatch:
        field_usage = usage_by_table[api_source, table]
        records = staged_df.filter(F.col("table_name") == table)
        return TableBatch(
            api_source,
            table,
            records=records.filter(F.isnotnull("id")),
            record_count=sum(row.leads_records for row in field_usage[True]),
            columns=_infer_columns(table, field_usage[True]),
            pulls=_pulls(field_usage[True]),
            unnumbered=records.filter(F.isnull("id")),
            unnumbered_pulls=_pulls(field_usage[False]),
        )

    return [
        build_batch(api_source, table) for api_source, table in sorted(usage_by_table)
    ]


def evolve_schema(
    stored: Iterable[RawColumn],
    incoming: Iterable[RawColumn],
    reserved: Iterable[str] = (),
) -> list[RawColumn]:
    """Return the stored columns with their pulls updated, followed by any new columns.

    Spark column names are case-insensitive, so name collisions are resolved with trailing underscores.
    """
    columns = {column.field: column for column in stored}
    used_names = {
        "",
        *ROW_KEY,
        "_pulls",
        *reserved,
        *(column.name.lower() for column in columns.values()),
    }
    for column in incoming:
        if existing := columns.get(column.field):
            columns[column.field] = replace(
                existing, pulls=sorted({*existing.pulls, *column.pulls})
            )
            continue
        name = column.field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns[column.field] = replace(column, name=name)
    return list(columns.values())


def _pulls(field_usage: Iterable[Row]) -> frozenset[int]:
    return frozenset(pull for row in field_usage for pull in row.pulls)


def _infer_columns(table: str, field_usage: list[Row]) -> list[RawColumn]:
    array_columns = [
        RawColumn(name, name, True, sorted(_pulls(field_usage)))
        for name in LINK_ARRAY_FIELDS.get(table, ())
    ]
    observed_columns = [
        RawColumn(row.field, row.field, row.is_json, row.pulls)
        for row in field_usage
        if row.field not in (None, "id")
    ]
    return evolve_schema(
        [], sorted(array_columns + observed_columns, key=lambda column: column.field)
    )


def _deduplicate_records(
    responses: DataFrame, source: str | None, per_pull: bool
) -> DataFrame:
    """Deduplicate by table, id and optionally pull. Keep one copy of each record that may get a generated id."""
    extracted_df = extract_tagged_records(repartition_small_input(responses), source)
    keyed_df = extracted_df.filter(
        F.isnotnull("id") | (F.col("api_source") == GENERATED_ID_SOURCE)
    ).select(
        "api_source",
        table_name(),
        "id",
        F.lit(None).cast("string").alias("_id_origin"),
        "pull_no",
        "response_id",
        "place",
        "fields",
    )
    position_keys = [
        F.when(F.isnull("id"), F.col(name)) for name in ("response_id", "place")
    ]
    pull_keys = ["pull_no"] if per_pull else []
    return get_latest_records(keyed_df, "id", "table_name", *pull_keys, *position_keys)


def _collect_field_usage(records: DataFrame) -> list[Row]:
    """Collect, per table and field, the pulls that contain the field and whether it is nested in the earliest.

    `leads_records` counts the records in which the field comes first, so it sums to the table's
    record count. For tables with too many fields, the result is capped but still shows the limit is exceeded.
    """
    fields_df = records.select(
        "*", F.posexplode_outer("fields").alias("field_no", "field", "value")
    )
    first_nested_pull = F.min(F.when(is_nested(F.col("value")), F.col("pull_no")))
    table_keys = ["api_source", "table_name", "has_ids"]
    return (
        fields_df.withColumn("has_ids", F.isnotnull("id"))
        .groupBy(*table_keys, "field", "pull_no")
        .agg(
            first_nested_pull.alias("first_nested"),
            F.count_if(F.coalesce("field_no", F.lit(0)) == 0).alias("leads"),
        )
        .groupBy(*table_keys, "field")
        .agg(
            F.sort_array(F.collect_list("pull_no")).alias("pulls"),
            F.min("first_nested").eqNullSafe(F.min("pull_no")).alias("is_json"),
            F.sum("leads").alias("leads_records"),
        )
        .withColumn(
            "field_rank",
            F.row_number().over(Window.partitionBy(*table_keys).orderBy("field")),
        )
        .filter(F.col("field_rank") <= 2 * MOST_FIELDS)
        .collect()
    )
