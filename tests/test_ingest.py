"""Tests for loading, merging, triaging and exporting landed API responses. All responses are synthetic."""

from __future__ import annotations

import csv
import json
import random
from pathlib import Path

import pytest

from lorehouse.functions.keys import CODE_ID_RANGE
from lorehouse.ingest import deliveries, export, ids, inspection, loader, queries, saga
from lorehouse.ingest.landing import read_landing, stream_landing
from lorehouse.reports.queries import load_build_report
from lorehouse.sources.store import TableStore
from lorehouse.sources.tables import read_table
from lorehouse.streaming.jobs import RawLoad
from tests.awkward_rows import (
    CREATURES,
    SAGA,
    TABLES,
    person,
    make_response,
    make_saga_entry,
)
from tests.support import make_df, collect_sorted_rows, write_tables

FIELDS = ["always", "early", "late", "rare"]


def make_responses_df(spark, rows):
    return make_df(spark, rows, "api_responses")


def make_schema_drift_responses() -> list[dict]:
    """Build four pulls of items in which fields are added, removed or intermittently missing."""
    rng = random.Random(4)
    rows = []
    for pull_no in (1, 2, 3, 4):
        for item_id in rng.sample(range(12), 8):
            field_names = ["always", "early" if pull_no < 3 else "late"] + ["rare"] * (
                rng.random() < 0.15
            )
            fields = {
                name: f"{name}{len(rows)}" for name in field_names if rng.random() < 0.9
            }
            rows.append(
                make_response(
                    len(rows), "creatures_items", {"id": item_id, **fields}, pull_no
                )
            )
    return rows


def upsert_sequentially(rows: list[dict]) -> list[tuple]:
    """Compute the expected rows by upserting each pull into a dictionary, in pull order."""
    items_by_id: dict[int, dict] = {}
    for pull_no in sorted({row["pull_no"] for row in rows}):
        records = [json.loads(row["body"]) for row in rows if row["pull_no"] == pull_no]
        columns = {name for record in records for name in record}
        for record in records:
            item = items_by_id.setdefault(record["id"], {"seen": 0})
            item.update(
                {name: record.get(name) for name in columns},
                pull=pull_no,
                seen=item["seen"] + 1,
            )
    return [
        tuple(map(item.get, ["id", *FIELDS, "pull", "seen"]))
        for _, item in sorted(items_by_id.items())
    ]


ARRIVAL_SCENARIOS = {
    "at_once": lambda rows: [rows],
    "twice": lambda rows: [rows, rows],
    "newest_pulls_first": lambda rows: [
        [row for row in rows if row["pull_no"] in pulls]
        for pulls in ((4,), (2, 3), (1,))
    ],
    "rare_field_late": lambda rows: [
        [row for row in rows if "rare" not in row["body"] or row["pull_no"] == 1],
        rows,
    ],
    "pulls_split_across_loads": lambda rows: [rows[0::3], rows[2::3], rows[1::3]],
}


@pytest.mark.parametrize("arrival", ARRIVAL_SCENARIOS)
def test_load_matches_sequential_upserts_for_any_arrival_order(spark, store, arrival):
    rows = make_schema_drift_responses()
    for batch in ARRIVAL_SCENARIOS[arrival](rows):
        loader.load_responses(make_responses_df(spark, batch), store)
    stored_df = loader.read_raw(store, "creatures_items", *FIELDS)
    assert collect_sorted_rows(
        stored_df, "id", *FIELDS, "pull_no", "pulls_seen"
    ) == upsert_sequentially(rows)


def test_schema_evolution_adds_columns_without_dropping_or_retyping(spark, store):
    first = person(
        1,
        "1",
        films=[f"{SAGA}films/2", 3],
        note="[plain]",
        url=f"{SAGA}people/1",
        home=f"{SAGA}planets/7",
    )
    second = person(
        2,
        "2",
        2,
        films="none",
        note={"a": 1},
        **{"NOTE": "x", "a.b`": "y", "_pulls": "z"},
    )
    loader.load_responses(make_responses_df(spark, [first]), store)
    (result,) = loader.load_responses(make_responses_df(spark, [second]), store)
    assert result == loader.LoadResult(
        "saga_people", 1, 2, ["NOTE_", "_pulls_", "a.b`"]
    )
    assert collect_sorted_rows(
        store.read("saga_people").drop("_id_origin", "_pulls")
    ) == [
        (1, '["2",3]', "7", "[plain]", f"{SAGA}people/1", None, None, None),
        (2, '"none"', None, '{"a":1}', None, "x", "z", "y"),
    ]


def test_retired_values_are_retained_and_can_be_excluded_on_read(spark, store):
    rows = [
        person(1, "1", name="Ada", height="170"),
        person(2, "2", height="90"),
        person(3, "1", 2, name="Ada"),
    ]
    loader.load_responses(make_responses_df(spark, rows), store)
    assert collect_sorted_rows(
        loader.read_raw(store, "saga_people", "height"), "id", "height"
    ) == [(1, "170"), (2, "90")]
    current_df = loader.read_raw(store, "saga_people", "height", keep_retired=False)
    assert collect_sorted_rows(current_df, "id", "height") == [(1, None), (2, "90")]


def test_generates_ids_for_card_endpoints_without_numeric_ids(spark, store):
    results = loader.load_responses(
        make_responses_df(spark, TABLES["api_responses"]), store, "cards"
    )
    row_counts = {result.table: result.row_count for result in results}
    assert row_counts == {"cards_cards": 7, "cards_cycles": 2, "cards_rulings": 3}
    assert collect_sorted_rows(store.read("cards_rulings"), "id", "title") == [
        (0, None),
        (1, "same"),
        (2, "same"),
    ]

    missing_id_df = make_responses_df(
        spark, [make_response(99, "cards_cards", {"data": [{"code": "stray"}]})]
    )
    assert loader.load_responses(missing_id_df, store) == [
        loader.LoadResult("cards_cards", 0, 7, [])
    ]


def make_ruling_responses() -> list[dict]:
    """Build four pulls of rulings: pulls 1 and 4 have no IDs or codes, pull 2 has one ID, and pull 3 has codes."""
    bodies = [
        (1, [{"title": "a", "old": 1}, {"title": "b"}]),
        (1, [{"title": "c", "old": 3}]),
        (2, [{"title": "dropped"}]),
        (2, [{"id": 1, "title": "numbered"}]),
        (3, [{"title": "dropped too"}, {"code": "x", "title": "coded"}]),
        (3, [{"code": "x", "title": "shadowed"}]),
        (4, [{"title": "newer"}]),
    ]
    return [
        make_response(i, "cards_rulings", {"data": data}, pull_no)
        for i, (pull_no, data) in enumerate(bodies)
    ]


@pytest.mark.parametrize(
    "loads",
    [[range(7)], [[6], [4, 5, 2, 3], [0, 1]], [[1, 2, 5], [0, 3, 4, 6, 1]]],
    ids=["once", "reversed", "split"],
)
def test_generated_ids_are_independent_of_batching_and_arrival_order(
    spark, store, loads
):
    for batch_indices in loads:
        loader.load_responses(
            make_responses_df(
                spark, [make_ruling_responses()[i] for i in batch_indices]
            ),
            store,
        )
    stored_df = store.read("cards_rulings")
    assert collect_sorted_rows(
        stored_df.filter("_id_origin IS DISTINCT FROM 'code:x'"),
        "id",
        "_id_origin",
        "title",
        "old",
    ) == [
        (0, "position", "newer", "1"),
        (1, None, "numbered", None),
        (1, "position", "b", None),
        (2, "position", "c", "3"),
    ]
    titles_df = loader.read_stored_cells(store).filter("column_name = 'title'")
    assert dict(collect_sorted_rows(titles_df, "record_id", "stored_value")) == {
        "0": "newer",
        "1": "numbered",
        "2": "c",
        "x": "coded",
    }


def test_streaming_load_matches_batch_load(spark, store, small_dir, tmp_path):
    responses_df = read_table(spark, small_dir, "api_responses").filter(
        "api_source = 'cards'"
    )
    responses_df.repartition(3).write.parquet(str(tmp_path / "landing"))
    loader.load_responses(responses_df, store)
    streaming_job = RawLoad(TableStore(spark, str(tmp_path / "streamed")))
    streaming_job.catch_up(
        stream_landing(spark, str(tmp_path / "landing"), files_per_batch=1)
    )
    assert streaming_job.store.tables() == store.tables()
    for table in store.tables():
        assert collect_sorted_rows(
            streaming_job.store.read(table), *store.read(table).columns
        ) == collect_sorted_rows(store.read(table))


@pytest.mark.parametrize("any_task_size", [50], indirect=True)
def test_incremental_load_rewrites_only_affected_files(spark, store, any_task_size):
    for start_id in (0, 10, 20, 30):
        loader.load_responses(
            make_responses_df(
                spark,
                [person(i, i, name="old") for i in range(start_id, start_id + 10)],
            ),
            store,
        )
    files_before = set(store.read("saga_people").inputFiles())
    loader.load_responses(
        make_responses_df(spark, [person(99, 12, 2, name="new", guild="g")]), store
    )
    assert (
        len(files_before - set(store.read("saga_people").inputFiles()))
        == 1
        < len(files_before) - 2
    )
    expected = [(i, "new", "g") if i == 12 else (i, "old", None) for i in range(40)]
    assert (
        collect_sorted_rows(store.read("saga_people"), "id", "name", "guild")
        == expected
    )
    assert store.current("saga_people").row_count == 40
    assert [
        Path(version_dir).name for version_dir in store.superseded("saga_people")
    ] == ["v00000002"]


def test_table_exceeding_field_limit_does_not_block_other_tables(
    spark, store, monkeypatch
):
    monkeypatch.setattr(deliveries, "MOST_FIELDS", 3)
    wide_response = make_response(
        2, "creatures_items", {"id": 1, **dict.fromkeys("abcdefghij", 0)}
    )
    rejected, loaded = loader.load_responses(
        make_responses_df(spark, [person(1, "1", name="Ada"), wide_response]), store
    )
    assert "more than 3 fields" in rejected.refusal
    assert (loaded.row_count, store.tables()) == (1, ["saga_people"])


def test_values_are_stored_without_truncation_or_reformatting(spark, store):
    link = f"{CREATURES}shop/7/"
    literals = [
        "12345678.5",
        "0.0001",
        "1.50",
        "-0",
        "1E+2",
        "9" * 1200,
        '[1.50,{"a":0.0001,"b":"2.50, 1"}]',
    ]
    literals.append("[" * 1000 + "]" * 1000)
    fields = {f"f{i}": (literal, literal) for i, literal in enumerate(literals)}
    fields["long"] = json.dumps("x" * 21_000_000), "x" * 21_000_000
    nested_json = f'"]",["{link}"],{{"a":["{link}"]}}'
    fields["links"] = f'["{link}",{nested_json},"{link}"]', f'["7",{nested_json},"7"]'
    body = (
        '{"id": 1, '
        + ", ".join(f'"{name}": {raw_json}' for name, (raw_json, _) in fields.items())
        + "}"
    )
    loader.load_responses(
        make_responses_df(spark, [make_response(1, "creatures_items", body)]), store
    )
    cells = dict(
        collect_sorted_rows(
            loader.read_stored_cells(store), "column_name", "stored_value"
        )
    )
    assert [
        name for name, (_, expected) in fields.items() if cells.get(name) != expected
    ] == []


def test_body_that_is_not_a_single_json_value_is_malformed(spark):
    bodies = [
        '{"id":2}],"z":[1',
        '{"id":2}]},"z":{"q":[1',
        '{"id":2}]}} x',
        '{"id":2},{"id":3}',
        '{"id":1.}',
    ]
    responses_df = make_responses_df(
        spark,
        [make_response(i, "creatures_items", body) for i, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(inspection.with_outcomes(responses_df), "outcome") == [
        ("bad_json",)
    ] * len(bodies)


def test_urls_in_text_fields_are_not_converted_to_ids(spark, tmp_path):
    saga_link = f"{SAGA}people/5"
    shop_link = f"{CREATURES}shop/5/"
    responses = [
        person(1, "1", name=saga_link, height=saga_link, homeworld=saga_link),
        make_response(
            2, "creatures_items", {"id": 1, "cost": shop_link, "shop": shop_link}
        ),
    ]
    data_dir = write_tables(tmp_path, {"api_responses": responses})
    merged_df = queries.merge_people_into_raw(spark, data_dir)
    assert collect_sorted_rows(merged_df, "name", "height", "homeworld") == [
        (saga_link, saga_link, "5")
    ]
    assert collect_sorted_rows(
        queries.load_items_evolving(spark, data_dir), "cost", "shop"
    ) == [(shop_link, "5")]
    assert collect_sorted_rows(
        load_build_report(spark, data_dir), "height_category"
    ) == [("Unknown",)]


def test_failed_load_leaves_table_unchanged(spark, store, monkeypatch):
    def fail_publish(*_, **__):
        raise OSError("stopped before publishing")

    loader.load_responses(make_responses_df(spark, [person(1, "1", name="Ada")]), store)
    monkeypatch.setattr(TableStore, "publish", fail_publish)
    with pytest.raises(OSError, match="stopped"):
        loader.load_responses(
            make_responses_df(spark, [person(2, "1", 2, name="Bo", guild="g")]), store
        )
    assert collect_sorted_rows(
        loader.read_raw(store, "saga_people", "name", "guild")
    ) == [(1, "Ada", None, 1, 1, 1)]


def test_merge_is_idempotent_and_preserves_columns(spark, store, awkward_dir):
    people_df, responses_df = (
        read_table(spark, awkward_dir, name) for name in ("raw_people", "api_responses")
    )
    first_merge_df = saga.merge_people(people_df, responses_df, store)
    first_snapshot_df = store.read("raw_people")
    second_merge_df = saga.merge_people(first_snapshot_df, responses_df, store)
    assert collect_sorted_rows(store.read("raw_people")) == collect_sorted_rows(
        first_snapshot_df
    )
    assert {*people_df.columns, "guild"} <= set(first_merge_df.columns)
    assert second_merge_df.columns == first_merge_df.columns
    assert collect_sorted_rows(second_merge_df.drop("action")) == collect_sorted_rows(
        first_merge_df.drop("action")
    )
    assert {row.action for row in second_merge_df.collect()} == {"kept", "unchanged"}


@pytest.mark.parametrize("layout", ["json", "jsonl"])
def test_films_load_from_landed_json_files(spark, store, tmp_path, layout):
    links = [f"{SAGA}people/1", 2, f"{SAGA}people/3/", f"{SAGA}people/1"]
    old_response = make_response(
        1, "saga_films", {"result": [make_saga_entry("7", title="Old")]}
    )
    new_response = make_response(
        2,
        "saga_films",
        {
            "result": [
                make_saga_entry("7", episode_id=4, characters=links, planets='["1"]')
            ]
        },
        2,
    )
    (tmp_path / "landing").mkdir()
    for row in (old_response, new_response):
        text = json.dumps(row, default=str, indent=2 if layout == "json" else None)
        (tmp_path / "landing" / f"{row['response_id']}.json").write_text(text)
    films_df = saga.load_film_table(
        read_landing(spark, str(tmp_path / "landing"), layout), store
    )
    assert collect_sorted_rows(films_df) == [
        (7, None, "4", None, None, ["1", f"{SAGA}people/3/", "1"], [], [], [], [])
    ]


def test_bodies_layout_derives_metadata_from_file_path(spark, store, tmp_path):
    for response_id, pull_no, title in ((5, 2, "New"), (9, 1, "Old")):
        partition_dir = (
            tmp_path
            / "landing"
            / f"api_source=saga/endpoint=films/kind=data/pull_no={pull_no}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / f"{response_id}.json").write_text(
            json.dumps({"result": [make_saga_entry("7", title=title)]}, indent=2)
        )
    responses_df = read_landing(spark, str(tmp_path / "landing"), "bodies")
    assert responses_df.dtypes == make_responses_df(spark, []).dtypes
    assert collect_sorted_rows(responses_df, "response_id", "endpoint", "pull_no") == [
        (5, "films", 2),
        (9, "films", 1),
    ]
    assert collect_sorted_rows(
        saga.load_film_table(responses_df, store), "id", "title"
    ) == [(7, "New")]

    streaming_job = RawLoad(TableStore(spark, str(tmp_path / "streamed")))
    streaming_job.catch_up(
        stream_landing(
            spark, str(tmp_path / "landing"), files_per_batch=2, layout="bodies"
        )
    )
    assert collect_sorted_rows(streaming_job.result()) == [("saga_films", 7, 2, 5, 2)]


def test_triage_deduplicates_responses_and_partitions_by_verdict(spark, store):
    triaged_df = inspection.triage(
        make_responses_df(spark, TABLES["api_responses"]), store
    )
    assert {Path(file).parent.name for file in triaged_df.inputFiles()} == {
        "verdict=accepted",
        "verdict=quarantine",
    }
    distinct_responses = {
        (row["response_id"], row["body"]) for row in TABLES["api_responses"]
    }
    assert collect_sorted_rows(triaged_df, "response_id", "body") == sorted(
        distinct_responses
    )
    assert collect_sorted_rows(
        triaged_df.filter("verdict = 'accepted'").select("outcome").distinct()
    ) == [("listing",), ("ok",)]


def test_exported_text_round_trips_through_spark_and_python_csv_readers(
    spark, tmp_path
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(" \t\r\n\",\\#'a0é🚀[{", k=rng.randrange(1, 9)))
        for _ in range(300)
    ]
    texts.append("x" * 100_000)
    cards_response = make_response(
        1,
        "cards_cards",
        {"data": [{"id": i, "text": text} for i, text in enumerate(texts)]},
    )
    version_dir = export.export_source(
        make_responses_df(spark, [cards_response]), "cards", str(tmp_path)
    )
    assert collect_sorted_rows(
        export.read_export(spark, str(tmp_path), "cards", "cards", "text")
    ) == list(enumerate(texts))
    csv_rows = []
    for csv_path in Path(version_dir).glob("*/*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            csv_rows += [
                (int(row["id"]), row["text"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(csv_rows) == list(enumerate(texts))


def test_export_fully_replaces_previous_export(spark, tmp_path):
    first_version_dir = export.export_source(
        make_responses_df(spark, TABLES["api_responses"]), "cards", str(tmp_path)
    )
    assert sorted(path.name for path in Path(first_version_dir).glob("cards_*")) == [
        "cards_cards",
        "cards_cycles",
        "cards_rulings",
    ]
    review_response = make_response(
        1, "cards_reviews", {"data": [{"id": 5, "comments": [{"comment": "a"}]}]}
    )
    export.export_source(
        make_responses_df(spark, [review_response]), "cards", str(tmp_path)
    )
    reviews_df = export.read_export(
        spark, str(tmp_path), "cards", "reviews", "comments"
    )
    assert collect_sorted_rows(reviews_df) == [(5, '[{"comment":"a"}]')]
    assert (
        collect_sorted_rows(
            export.read_export(spark, str(tmp_path), "cards", "cards", "title")
        )
        == []
    )


def test_numeric_codes_are_cast_to_ids_and_collisions_are_flagged(spark):
    codes_df = make_df(spark, [("7",), ("07",), ("7",), ("8",), (None,)], "code string")
    assert collect_sorted_rows(ids.code_ids(codes_df)) == [
        ("07", 7, 1, True),
        ("7", 7, 2, True),
        ("8", 8, 1, False),
    ]


def test_non_numeric_codes_get_deterministic_uniformly_distributed_ids(
    spark, awkward_dir
):
    id_rows = ids.code_ids(
        make_df(spark, [("a",), *[(f"code-{n}",) for n in range(2000)]], "code string")
    ).collect()
    buckets = [row.id * 10 // CODE_ID_RANGE for row in id_rows]
    assert set(buckets) == set(range(10))
    assert all(150 < buckets.count(bucket) < 250 for bucket in range(10))
    cycles_df = queries.assign_code_ids(spark, awkward_dir)
    assert collect_sorted_rows(cycles_df, "code", "record_count", "collides") == [
        ("A", 1, False),
        ("a", 2, False),
    ]
    assert collect_sorted_rows(cycles_df.filter("code = 'a'"), "id") == [
        (row.id,) for row in id_rows if row.code == "a"
    ]
