"""Small edge-case tables. All rows, including the malformed JSON, are synthetic test data."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from itertools import cycle, islice

from lorehouse.functions.links import API_ROOTS

SAGA = API_ROOTS["saga"]
CREATURES = API_ROOTS["creatures"]
LARGE_ID = 5_000_000_000
IDS = [
    1,
    2,
    3,
    4,
    5,
    7,
    8,
    9,
    10,
    11,
    12,
    13,
    14,
    17,
    18,
    19,
    20,
    21,
    22,
    23,
    LARGE_ID,
    -6,
]

NUMBERS = [
    "0",
    "1",
    "007",
    "50",
    "100",
    "200",
    "201",
    "250",
    "301",
    "3",
    "8",
    None,
    "",
    " 12",
    "12\n",
    "-3",
    "3.0",
]
NUMBERS += ["1,240", "NaN", "٣", "9" * 15, "9" * 19, "2"]
DECIMALS = [
    "0",
    "0.5",
    "1",
    "2",
    "999.5",
    "1,005",
    "999,995",
    "1,234,565,000,000",
    "10.50",
    "1200km",
    "900mk",
    None,
]
DECIMALS += ["unknown", "1.", ".5", "1.2.3", "20-140", " 12", "100.5"]
NAMES = [
    "Ada",
    None,
    "",
    "  ",
    "Ada",
    "Žofie 星",
    "é",
    "🚀 Military transport",
    'Bo "the Elder"',
    "\t",
]
DATES = [
    "2014-12-31",
    "2015-01-01",
    "2024-02-29",
    "2023-02-29",
    None,
    "2017-1-1",
    "2017-01-01",
    "2025-06-29",
    "x",
]
TIMESTAMPS = [
    "2020-01-01T00:00:00Z",
    "2020-01-01T23:59:59.123456Z",
    "2020-01-01T24:00:00Z",
    "2020-02-30T00:00:00Z",
]
TIMESTAMPS += ["2020-01-01T00:00:00", "2020-01-01T00:00:00.1234567Z", None]
ID_LISTS = [
    '["1", "2", "01", 3, null, "x", "99"]',
    f'["{LARGE_ID}", "1", 4.0, ["2"]]',
    "[]",
    None,
    "null",
    '["1", "2"',
]
ID_LISTS += [
    '{"0": "1"}',
    "['1']",
    '["1"] x',
    json.dumps(list(map(str, IDS))),
    '["1", "5", "8"]',
]


def table(**columns: list) -> list[dict]:
    """Build one row per ID. Each column cycles through its values, offset by the column's position."""
    values = [
        islice(cycle(column_values), offset, None)
        for offset, column_values in enumerate(columns.values())
    ]
    return [
        dict(zip(["id", *columns], row, strict=True))
        for row in zip(IDS, *values, strict=False)
    ]


def documents(*values: object) -> list[str | None]:
    """Serialize the values as JSON and append null and malformed JSON cases."""
    return [*map(json.dumps, values), None, "null", '[{"slot": 1', "NaN"]


def make_response(
    response_id: int,
    table_name: str,
    body: object,
    pull_no: int = 1,
    **overrides: object,
) -> dict:
    """Build a landed API response for the source and endpoint in `table_name`, with a fetch date based on `pull_no`."""
    source, endpoint = table_name.split("_", 1)
    fetched_at = datetime(2025, 3, 4 * pull_no, 23, 45, tzinfo=UTC) + timedelta(
        minutes=response_id
    )
    return {
        "response_id": response_id,
        "api_source": source,
        "endpoint": endpoint,
        "kind": "data",
        "pull_no": pull_no,
        "url": f"{endpoint}/{response_id % 3}",
        "fetched_at": fetched_at,
        "landed_at": fetched_at + timedelta(minutes=30 * (response_id % 4)),
        "http_status": 200,
        "body": (
            body
            if body is None or isinstance(body, str)
            else json.dumps(body, indent=1)
        ),
    } | overrides


def make_saga_entry(uid: object, **fields: object) -> dict:
    return {"uid": uid, "properties": fields}


def person(response_id: int, uid: object, pull_no: int = 1, **fields: object) -> dict:
    return make_response(
        response_id, "saga_people", {"result": make_saga_entry(uid, **fields)}, pull_no
    )


def node(unique_id: str, *parents: str | None, **overrides: object) -> dict:
    """Build a lineage node from an ID of the form `<resource type>.<package>.<name>`."""
    resource_type, package, name = unique_id.split(".", 2)
    id_fields = {
        "unique_id": unique_id,
        "name": name,
        "resource_type": resource_type,
        "package_name": package,
    }
    return (
        id_fields | {"depends_on": list(parents), "materialization": "view"} | overrides
    )


def _make_type_slot(slot: object, name: str | None) -> dict:
    return {"slot": slot, "type": {"name": name}}


def _make_stats(*pairs: tuple[str, object]) -> list[dict]:
    return [{"base_stat": value, "stat": {"name": name}} for name, value in pairs]


def _make_ability(name: str | None, is_hidden: object, slot: object = 1) -> dict:
    return {"ability": {"name": name}, "is_hidden": is_hidden, "slot": slot}


def _make_move(name: str, url: str, *details: tuple[object, str | None]) -> dict:
    entries = [
        {"level_learned_at": level, "move_learn_method": {"name": method}}
        for level, method in details
    ]
    return {"move": {"name": name, "url": url}, "version_group_details": entries}


def _make_damage_relations(**relations: list[str | None]) -> str:
    return json.dumps(
        {
            f"{kind}_damage_to": [{"name": name} for name in names]
            for kind, names in relations.items()
        }
    )


_CARD_TEXTS = ['[click]: "a", b\\\r\n\rc ', "{x}", " \\", "", '"', "null", "#1\n\n"]
_FILM_LINKS = [
    f"{SAGA}people/1",
    15,
    None,
    f"{SAGA}people/2/",
    "elsewhere",
    f"{SAGA}people/1",
    ["3"],
    "[4]",
]
_RESPONSES = [
    person(
        1,
        "1",
        name="Ada",
        height="180",
        mass="0",
        homeworld=f"{SAGA}planets/1",
        url=f"{SAGA}people/1",
    ),
    person(2, "01", name="Shadowed", height="99"),
    person(
        3,
        "1",
        5,
        name="[Ada]",
        height=201,
        gender=None,
        homeworld=f"{SAGA}planets/99",
        guild={"a": 1},
    ),
    person(
        4,
        2,
        5,
        name=" ",
        height="100",
        Name="other case",
        homeworld=f"{SAGA}planets/2/",
    ),
    person(5, None, 6, name="No id", height="1"),
    person(6, "77", 6, name="New", height="0", mass=2.5, homeworld="2", action="jump"),
    person(7, "3", 6, name="Failed") | {"http_status": 500},
    person(8, "4", 6, name="Unanswered") | {"http_status": None},
    person(9, "5", 2) | {"landed_at": datetime(2025, 4, 8, tzinfo=UTC)},
    *[
        make_response(10 + i, "saga_people", body, 6)
        for i, body in enumerate(
            [None, "", "[]", "{", '{"result": 5}', "{} {}", "{'result': 1}", " {} "]
        )
    ],
    make_response(
        20,
        "saga_people",
        {"results": [{"uid": "1"}, {"uid": 3}, {"uid": "77"}, {"uid": "x"}, 4]},
        6,
        kind="listing",
    ),
    make_response(
        21,
        "saga_planets",
        {
            "result": [
                make_saga_entry("1", name="Ada", surface_water="0.5"),
                7,
                {"uid": "3"},
            ]
        },
    ),
    make_response(
        22,
        "saga_planets",
        {
            "result": make_saga_entry(
                "2", name=None, population="007", surface_water="1,0.49"
            )
        },
    ),
    make_response(
        23,
        "saga_films",
        {
            "result": [
                make_saga_entry("1", title="A", characters=_FILM_LINKS, planets='["1"]')
            ]
            * 2
        },
    ),
    make_response(
        24,
        "saga_films",
        {
            "result": [
                make_saga_entry("2", episode_id=4, species={}, url=f"{SAGA}films/2")
            ]
        },
        2,
    ),
    make_response(
        30,
        "creatures_items",
        {
            "id": 1,
            "name": "a",
            "fling_power": 10,
            "cost": 3.0,
            "category": {"name": "c"},
        },
    ),
    make_response(
        31,
        "creatures_items",
        {
            "id": 2,
            "name": "b",
            "fling_power": 5,
            "sprites": "x",
            "category": '{"name":1}',
        },
    ),
    make_response(
        32,
        "creatures_items",
        {"id": 1, "rarity": None, "shop": f"{CREATURES}shop/9//", "sprites": {"a": 1}},
        2,
    ),
    make_response(33, "creatures_items", {"id": 3, "name": "only here"}, 2),
    make_response(34, "creatures_items", {"id": 3, "cost": "never stands"}, 2),
    make_response(35, "creatures_items", {"message": "no id"}, 3),
    make_response(
        40,
        "cards_cards",
        {
            "data": [
                {"code": f"0{n}", "text": text} for n, text in enumerate(_CARD_TEXTS)
            ]
        },
    ),
    make_response(
        41,
        "cards_cards",
        {"data": [{"code": "0", "cost": 1, "uniqueness": True}, {"code": "w"}, {}, 5]},
        2,
    ),
    make_response(
        42,
        "cards_cycles",
        {"data": [{"code": "a"}, {"code": "A"}, {"code": "a"}, {"code": None}]},
    ),
    make_response(
        44, "cards_rulings", {"data": [{"title": "same"}, None, {"title": "same"}]}
    ),
    make_response(43, "cards_rulings", {"data": [{"title": None}]}),
    make_response(
        45, "cards_prebuilts", {"data": []}, landed_at=datetime(2024, 1, 1, tzinfo=UTC)
    ),
]

_SQL_SNIPPETS = [
    "SELECT a and(b) -- from old.t or\nFROM raw.a\nJOIN\t`p-1`.`raw`.`b` join [cc] join [c] join raw.a",
    "select x is distinct from t.y, éor z from {{ var('a', \"b\") }} join a.b.c.d join a.b) from {{var(c)}} where",
    "sum(x) over (Partition by y order by z)\r\nqualify when_ 1 having\n",
]
_MODEL_CHAIN = [f"model.p.int_{n}" for n in range(19)]
_NODES = [
    node(
        "source.p.a",
        source_name="shop",
        file_path="models/staging/x.yml",
        schema_name="s",
        table_identifier="t",
    ),
    node(
        "source.q.a",
        source_name="crm",
        file_path="x.yml",
        schema_name="s",
        table_identifier="t",
        has_freshness=True,
    ),
    node(
        "source.q.b",
        database_name="d",
        schema_name="s",
        table_identifier="t",
        description="d",
    ),
    node(
        "model.p.stg_a",
        "source.p.a",
        "source.q.a",
        "source.p.a",
        None,
        "gone",
        file_path="models/staging/shop/a.sql",
    ),
    node(
        "model.p.stg_b",
        _MODEL_CHAIN[6],
        "model.p.stg_b",
        file_path="m/marts/staging/marts/b.sql",
        raw_code=_SQL_SNIPPETS[0],
    ),
    node(
        "model.p.stg_c",
        _MODEL_CHAIN[5],
        "model.p.stg_b",
        file_path="m/marts/c.sql",
        model_version="2",
        raw_code=_SQL_SNIPPETS[1],
    ),
    *[
        node(child, parent)
        for parent, child in zip(
            ["model.p.stg_a", *_MODEL_CHAIN], _MODEL_CHAIN, strict=False
        )
    ],
    node(
        "model.shared.calendar",
        file_path="m/base/c.sql",
        access_level="public",
        column_docs=[],
        raw_code=_SQL_SNIPPETS[2],
    ),
    node(
        "model.p.tmp_wide",
        *_MODEL_CHAIN[:7],
        "source.p.a",
        "model.shared.calendar",
        materialization=None,
    ),
    *[
        node(
            f"model.p.fct_{name}", "model.shared.calendar", "source.p.a", description=""
        )
        for name in "aéZ"
    ],
    node(
        "model.p.dim_x",
        "model.p.dim_z",
        access_level="public",
        description="d",
        column_docs=[{"description": "d"}],
    ),
    node("model.p.dim_y", "model.p.dim_x", materialization="ephemeral"),
    node(
        "model.p.dim_z",
        "model.p.dim_x",
        "model.p.dim_y",
        materialization="table",
        is_contract_enforced=True,
    ),
    node("model.p.off", "model.p.fct_a", is_enabled=False),
    node(
        "exposure.p.page",
        "model.p.dim_z",
        "model.p.dim_x",
        "source.q.a",
        "model.p.tmp_wide",
        "model.p.off",
    ),
    node(
        "test.p.u",
        "model.p.stg_b",
        "model.p.stg_a",
        test_kind="unique",
        column_name="id",
        file_path="t/s.yml",
    ),
    node("test.p.n", "model.p.stg_a", test_kind="not_null", column_name="id"),
    node("test.p.u2", "model.p.stg_c", test_kind="unique", column_name=""),
    node("test.p.n2", "model.p.stg_c", test_kind="not_null", column_name=""),
    node("test.p.lost", depends_on=None),
]

TABLES = {
    "api_responses": [*_RESPONSES, *_RESPONSES[::3]],
    "raw_people": table(
        height=NUMBERS,
        name=NAMES,
        mass=NUMBERS,
        homeworld=["1", "01", "2", "99", None, "", "1"],
        gender=["Male", "female", " female", None, ""],
        birth_year=[None, "3AR", None],
        created=TIMESTAMPS,
    ),
    "raw_planets": table(
        name=NAMES,
        climate=["Temperate, arid", None, "frozen", "SWAMP", "", "toxic"],
        terrain=["Desert", "lake, forest", None, "city", "lava"],
        surface_water=NUMBERS,
        diameter=["0", "5000", "15001", None, "9" * 18],
        population=NUMBERS,
    ),
    "raw_species": table(
        people=ID_LISTS,
        name=NAMES,
        homeworld=NUMBERS,
        average_height=NUMBERS,
        average_lifespan=NUMBERS,
    ),
    "raw_films": table(
        title=NAMES,
        episode_id=["1", "4", "4", None, "1000", "9", "0"],
        release_date=DATES,
        **dict.fromkeys(
            ["characters", "planets", "starships", "vehicles", "species"], ID_LISTS
        ),
    ),
    "raw_craft": table(
        kind=["starship", "vehicle", "starship", "starship", "Starship"],
        name=NAMES,
        craft_class=[
            "Dreadnought",
            "speeder bike",
            None,
            "Assault Walker",
            "yacht",
            "cargo pod",
        ],
        manufacturer=["9 Élan -- Works!", "", None, " a_b "],
        consumables=["none", "None", "", "unknown", "2 days"],
        pilots=ID_LISTS,
        films=ID_LISTS[:-1],
        **dict.fromkeys(
            ["cost_in_credits", "length_m", "max_atmosphering_speed", "cargo_capacity"],
            DECIMALS,
        ),
        **dict.fromkeys(["passengers", "crew", "hyperdrive_rating", "mglt"], DECIMALS),
    ),
    "raw_creatures": table(
        name=["jab", None, "", "Ada"],
        height=NUMBERS,
        weight=NUMBERS,
        types=documents(
            [
                _make_type_slot(2, "moss"),
                _make_type_slot(1, "tide"),
                _make_type_slot(1, "ember"),
            ],
            [_make_type_slot("01", "moss"), 5, {"slot": 2, "type": "tide"}],
            [
                _make_type_slot(1, None),
                _make_type_slot(1, "tide"),
                _make_type_slot(2, "Tide"),
            ],
            [_make_type_slot(1, "tide"), _make_type_slot(2, "tide")],
            _make_type_slot(1, "tide"),
        ),
        stats=documents(
            _make_stats(
                ("hp", 45),
                ("hp", "55"),
                ("attack", 71),
                ("special-attack", 50),
                ("luck", 400),
            ),
            _make_stats(("defense", 21), ("speed", 3.0), ("hp", -1), ("attack", None)),
            _make_stats(("hp", None)),
            _make_stats(("hp", 0)),
        ),
        abilities=documents(
            [
                _make_ability("Hide", None),
                _make_ability("hide", False, "x"),
                _make_ability("Hide", True, 3),
                _make_ability(None, True),
            ],
            [_make_ability("🜁", True), _make_ability("ﬀ", "true"), "hide"],
            [],
        ),
        moves=documents(
            [
                _make_move(
                    "a-jab", f"{CREATURES}move/1/", (None, "machine"), (5, "egg")
                ),
                _make_move("a-jab", "2", (1, "tutor")),
            ],
            [
                _make_move("b", "1"),
                _make_move("c", f"{CREATURES}move/8", (20, None)),
                _make_move("d", "x/1/", (1, "tutor")),
                None,
            ],
        ),
        species=documents(
            {"url": "x/generation/6/generation/2/", "is_legendary": True},
            {"url": "generation/5/", "is_legendary": "true", "is_mythical": 1},
            [{"is_mythical": True}],
            {"url": "/generation/05/", "is_mythical": True},
            {},
            {"url": None},
        ),
    ),
    "raw_moves": table(
        move_type=documents({"name": "tide"}, {"name": None}, ["tide"]),
        damage_class=documents({"name": "status"}),
        generation=documents(
            {"url": "generation/2/generation/3/"}, {"url": "generation/4"}
        ),
        effect_entries=documents(
            [
                {"effect": "burn", "language": {"name": "de"}},
                {"effect": "may heal or trap", "language": {"name": "en"}},
            ],
            [
                {"language": {"name": "en"}},
                {"effect": "burn", "language": {"name": "en"}},
            ],
        ),
        **dict.fromkeys(["power", "pp", "accuracy", "priority"], NUMBERS),
    ),
    "raw_cards": table(
        code=["001", "001", None, "2", "3", "4"],
        title=NAMES,
        type_code=["identity", "ice", "agenda", "program", None, "token", "hardware"],
        faction_code=["a", "a", None, "b", "gone"],
        pack_code=["core", "p", None, "q", "r", "p", "gone", "s"],
        side_code=["corp", "runner", "Corp", None],
        keywords=["a - b - ", "", None, "a-b"],
        card_text=[
            "GAIN\n2 Credits",
            "credit, then gain",
            "Icebreaker 🚀",
            None,
            "1 credit for each",
        ],
        uniqueness=["true", "True", "t", None, "1"],
        **dict.fromkeys(
            ["cost", "strength", "advancement_cost", "agenda_points", "faction_cost"],
            NUMBERS,
        ),
        pack_position=["1", "2", "2", "02", "3", None, "7"],
        memory_cost=["1", "01", None],
    ),
    "raw_packs": table(
        code=["core", "p", "q", None, "r", "s"],
        cycle_code=["c", "c", "c", None, "c"],
        date_release=DATES,
    ),
    "raw_lookups": [
        {"endpoint": "factions", "id": 2, "code": "a", "name": "Old A"},
        {"endpoint": "factions", "id": 1, "code": "a", "name": "A", "color": "abc"},
        {"endpoint": "factions", "id": 3, "code": "idle", "color": "#def"},
        {"endpoint": "factions", "id": 4, "name": "No code"},
        {"endpoint": "card_types", "id": 1, "code": "ice", "name": "Ice"},
        {"endpoint": "card_types", "id": 2, "code": "b", "name": "Not a faction"},
        {
            "endpoint": "creature_types",
            "id": 1,
            "code": "tide",
            "damage_relations": _make_damage_relations(double=["moss", None] * 2),
        },
        {
            "endpoint": "creature_types",
            "id": 2,
            "code": "tide",
            "damage_relations": _make_damage_relations(no=["moss"]),
        },
        {
            "endpoint": "creature_types",
            "id": 3,
            "code": "moss",
            "damage_relations": _make_damage_relations(no=["tide"], half=["tide"]),
        },
        {"endpoint": "creature_types", "id": 4, "code": "void"},
    ],
    "lineage_nodes": _NODES,
    "pages": [
        {"page_id": page_id, "url": url}
        for page_id, url in enumerate(
            [
                None,
                "",
                "a.b?u=http://c/d?e",
                "android-app://x/y/#f",
                "https://h/?subpage=2&page=3&utm_source=",
                "h/p/",
            ]
        )
    ],
}
