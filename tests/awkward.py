"""Generate a small warehouse of edge-case test data. All values, valid or corrupt, are synthetic.

Values are sampled from short lists so that ties, duplicates and collisions are common.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattledger.sources.csv import LINE_TABLES
from wattledger.sources.warehouse import SCHEMAS

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

TASK_NAMES = [
    "Text_Generation",
    "text_generation",
    "Reasoning",
    "Sentence_Similarity",
    "ÉTÉ",
    "",
    None,
]
SCORE_TYPES = ["text_generation", "reasoning", "sentence_similarity", "ÉtÉ", "été", ""]
MODEL_NAMES = [
    "Alpha-Chat-7B",
    "alpha-chat-7b",
    "Alpha-Chat-7B-Plus",
    "Beta.Think",
    "Gamma",
    "é",
    "😀",
    "",
]
MODELS = [
    f"{company}/{name}"
    for company in ("acme", "Acme", "ｚeta", "")
    for name in MODEL_NAMES
]
MALFORMED_MODELS = ["Gamma", "", "acme/Gamma/main", "//", None]
MAPPED_ALIASES = [
    "alpha7b",
    "Alpha7B",
    "alpha-prod",
    "beta",
    "gamma",
    "é",
    "😀😀😀",
    "a",
    "x/y",
    "ab",
    "NA",
]
UNMAPPED_ALIASES = [
    "",
    " beta",
    "ALPHA7B",
    "alpha7",
    "e\u0301",
    "É",
    "😀😀",
    "my_ALPHA.chat.7b-plus",
    "b" * 300,
]
SITES = ["north", "North", "rented-cloud", "côte", "", None]
TEAMS = ["Risk, Fraud", "legal", "", None]
NOTES = [
    None,
    "",
    "NA",
    " padded ",
    'rack "B", row 4',
    "a\nb\n\nc",
    "D:\\x\\",
    '\\"',
    '"',
    "#再",
    "a\r\nb",
]
EDGE_CASE_NUMBERS = [0.0, -0.0, -1.5, math.nan, math.inf, -math.inf, None]
EDGE_CASE_DATES = [
    *(
        "0000-01-01",
        "0001-02-03",
        "1582-10-10",
        "1969-12-31",
        "9999-11-30",
        "2025-01-15",
    ),
    *(
        "2026-02-30",
        "2025-11",
        "45678",
        "",
        " 2026-01-05 ",
        "2026-01-05\n",
        "2026-1-5",
        None,
    ),
    *(
        "2026-01-31 23:59:59",
        "2026-01-05T24:00:00",
        "2026-01-05 10:00",
        "2026-01-05 10:00:00.5",
    ),
    *(
        "05/01/2026",
        "31/02/2026",
        "2026/01/05",
        " 2026/01/05",
        "01/01/0000",
        "２０２６-01-05",
    ),
    *(
        "2025-03-09 02:30:00",
        "2025-03-30T02:30:00",
        "2026-01-05 10:00:60",
        "10/10/1582",
    ),
]
FIELD_VALUES_BY_TYPE = {
    "whole": [
        "1",
        "+2",
        "-3",
        "007",
        "40",
        "41",
        "NA",
        "",
        "1.0",
        " 4",
        "9223372036854775808",
    ],
    "decimal": [
        "1",
        ".5",
        "2.",
        "2.5e-1",
        "-0",
        "1e999",
        "nan",
        "",
        "3d",
        "12,5",
        "inf",
        ".",
    ],
    "flag": ["True", "false", "FALSE", "null", "", "yes"],
    "text": [note for note in NOTES if note is not None],
    "Date": ["2026-01-05", "2026-02-28", "2025-12-31", *filter(None, EDGE_CASE_DATES)],
    "Model": MAPPED_ALIASES + UNMAPPED_ALIASES,
    "model": MODELS + [model for model in MALFORMED_MODELS if model is not None],
}
FIELD_TYPES = {
    **dict.fromkeys(
        ["usage_id", "user_id", "requests", "tokens", "stars", "year"], "whole"
    ),
    **dict.fromkeys(["score", "kwh", "spare", "co2_g_per_kwh"], "decimal"),
    **{"renewable": "flag", "Date": "Date", "Model": "Model", "model": "model"},
}
FEBRUARY_SNAPSHOT_DIR = "scores/energy_score_data_02_26"
HEADERS = {
    "energy/site_energy.csv": (
        '\ufeffnote,site,"kwh",renewable,year,co2_g_per_kwh,Site,"a.b, `c`"\r'
    ),
    "usage/usage_2026-01-28 (1).csv": "usage_id,Date,Model,user_id,team,site,requests,tokens,note",
    "usage/_early 100%.csv": "\ufeffModel,usage_id,Date,model\r",
    "usage/{b}*.csv": "Date,usage_id,requests,channel",
    "usage/no_ids.csv": "Date",
    "usage/.hidden.csv": "usage_id,Date,Model",
    "usage/old/nested.csv": "usage_id,Date,Model",
    "usage/partial.csv.tmp": "usage_id,Date,Model",
    f"{FEBRUARY_SNAPSHOT_DIR}/reasoning.csv": "score,model,stars,note",
    f"{FEBRUARY_SNAPSHOT_DIR}/text [é] (2)+x%20.v3.csv": "model,type,score,hardware,test_date",
    f"{FEBRUARY_SNAPSHOT_DIR}/2026.csv": "model_id,score",
    f"{FEBRUARY_SNAPSHOT_DIR}/header_only.csv": "model,score",
    f"{FEBRUARY_SNAPSHOT_DIR}/.reasoning.csv": "model,score",
    f"{FEBRUARY_SNAPSHOT_DIR}/upper.CSV": "model,score",
    f"{FEBRUARY_SNAPSHOT_DIR}/..noext": "model",
    f"{FEBRUARY_SNAPSHOT_DIR}/energy_score_data_03_26/reasoning.csv": "model,score",
    f"{FEBRUARY_SNAPSHOT_DIR} (copy)/reasoning.csv": "model,score",
    "scores/energy_score_data_13_25/reasoning.csv": "model,score",
    "scores/energy_score_data_11_25/notes.txt": "model,score",
    "scores/energy_score_data_10_25/reasoning.csv": "model,score,grade",
    "scores/energy_score_data_10_25/header_only.csv": "score,model",
    "scores/energy_score_data_12_24/reasoning.csv": "\ufeffmodel,score\r",
    "scores/energy_score_data_09_25": "model",
    "elsewhere.csv": "a,b",
}


def generate_edge_case_tables(seed: int, n_records: int = 900) -> Tables:
    """Generate rows for every warehouse table, enforcing only the invariants jobs may rely on."""
    rng = random.Random(seed)
    return {
        "usage_log": _generate_usage(rng, n_records),
        "alias_rules": [
            (alias, rng.choice(TASK_NAMES), _random_url(rng))
            for alias in MAPPED_ALIASES
        ],
        "rule_edits": _generate_rule_edits(rng),
        "model_scores": _generate_scores(rng),
        "model_cards": _generate_model_cards(rng),
        "energy_readings": _generate_readings(rng),
        **_generate_csv_tables(rng),
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_warehouse(warehouse_dir: Path, tables: Tables) -> str:
    """Write all warehouse tables. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(warehouse_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(warehouse_dir)


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: random.Random, step_hours: int) -> datetime:
    return datetime(2025, 12, 10) + timedelta(
        hours=rng.randrange(0, 56 * 24, step_hours)
    )


def _random_url(rng: random.Random) -> str | None:
    edge_cases = [
        None,
        "Gamma",
        "acme/Gamma",
        "https://hub.example.org/acme/Gamma?tab=files",
        "",
    ]
    return _maybe_edge_case(
        rng, f"https://hub.example.org/{rng.choice(MODELS)}", edge_cases, 0.25
    )


def _generate_usage(rng: random.Random, n_records: int) -> list[tuple]:
    rows = []
    for usage_id in [-(2**62), 2**62, *range(n_records)]:
        for exported_at in sorted(
            {_random_timestamp(rng, 12) for _ in range(rng.choice([1, 1, 1, 2, 3]))}
        ):
            row = (
                usage_id,
                _maybe_edge_case(
                    rng, str(_random_timestamp(rng, 24).date()), EDGE_CASE_DATES
                ),
                rng.choice(
                    [MAPPED_ALIASES[0]] * 8
                    + MAPPED_ALIASES * 2
                    + UNMAPPED_ALIASES
                    + [None]
                ),
                _maybe_edge_case(rng, rng.randrange(12), [None]),
                rng.choice(TEAMS),
                rng.choice(SITES),
                _maybe_edge_case(rng, rng.randrange(1, 4), [0, -1, None, 500, 2**33]),
                _maybe_edge_case(rng, rng.randrange(1000), [-1, None, 2**40]),
                rng.choice(TASK_NAMES),
                rng.choice(NOTES),
                exported_at,
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_rule_edits(rng: random.Random) -> list[tuple]:
    aliases = MAPPED_ALIASES[:7] + UNMAPPED_ALIASES[:4]
    return [
        (
            edit_id,
            rng.choice(aliases),
            rng.choice(TASK_NAMES),
            _random_url(rng),
            rng.random() < 0.3,
            _random_timestamp(rng, 400),
        )
        for edit_id in rng.sample(range(100), 25)
    ]


def _generate_scores(rng: random.Random) -> list[tuple]:
    months = [
        date(2025, 1, 1),
        date(2025, 11, 1),
        date(2026, 1, 1),
        *[date(2026, 2, 1)] * 2,
    ]
    rows = [
        (
            score_id,
            rng.choice(months),
            rng.choice(SCORE_TYPES[:2] * 3 + SCORE_TYPES),
            _maybe_edge_case(rng, rng.choice(MODELS), MALFORMED_MODELS, 0.05),
            _maybe_edge_case(
                rng, rng.choice([0.5, 2.0, 2.0, 8.25, 64.0]), EDGE_CASE_NUMBERS, 0.3
            ),
            rng.choice([1, 5, None]),
            rng.choice(NOTES),
        )
        for score_id in rng.sample(range(10_000), 450)
    ]
    return [
        *rows,
        (
            -1,
            rng.choice([date(2025, 6, 1), date(2026, 4, 1)]),
            "x",
            None,
            None,
            None,
            None,
        ),
    ]


def _generate_model_cards(rng: random.Random) -> list[tuple]:
    derived = [f"tuner/derived-{number}" for number in range(60)]
    models = rng.sample(MODELS, 24) + derived
    base_by_model = {
        model: _maybe_edge_case(
            rng, rng.choice(models), [None, "no/card", model, *MODELS[:3]], 0.3
        )
        for model in models
    }
    for cycle in (derived[:2], derived[2:9]):
        base_by_model.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    base_by_model.update(zip(derived[20:45], derived[21:46], strict=True))
    return [
        (
            model,
            base_model,
            rng.choice(TASK_NAMES[:3] + TASK_NAMES),
            _maybe_edge_case(rng, rng.choice([1.0, 7.0, 7.0, 70.0]), EDGE_CASE_NUMBERS),
            rng.choice([4, 16, 0, -8, None]),
        )
        for model, base_model in base_by_model.items()
    ]


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for reading_id in range(350):
        row = (
            reading_id,
            rng.randrange(6),
            rng.choice([*SITES[1:], "cold-store"]),
            _maybe_edge_case(
                rng,
                _random_timestamp(rng, 12)
                + timedelta(microseconds=rng.choice([0, 0, 1])),
                [None],
                0.05,
            ),
            _maybe_edge_case(rng, rng.randrange(1, 40) / 8, EDGE_CASE_NUMBERS),
            rng.choice([True, False, None]),
            _maybe_edge_case(rng, rng.randrange(500) / 2, EDGE_CASE_NUMBERS, 0.8),
        )
        rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _format_csv_field(value: str, always_quoted: bool) -> str:
    if always_quoted or set(value) & set('",\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def _generate_csv_record(rng: random.Random, header: str) -> str:
    columns = (
        header.replace('"a.b, `c`"', "x").strip("\ufeff\r").replace('"', "").split(",")
    )
    values = [
        rng.choice(FIELD_VALUES_BY_TYPE[FIELD_TYPES.get(column, "text")])
        for column in columns
    ]
    values = _maybe_edge_case(
        rng, values, [values[:1], values[:-1], [*values, ""], [*values, "x", "y"]]
    )
    fields = (
        _format_csv_field(value, always_quoted=rng.random() < 0.1) for value in values
    )
    return _maybe_edge_case(
        rng, ",".join(fields), ["", "   "], 0.05
    ) + "\r" * header.endswith("\r")


def _generate_csv_tables(rng: random.Random) -> Tables:
    upload_times = [
        datetime(2026, 1, 10),
        datetime(2026, 1, 20),
        datetime(2026, 1, 29, 12),
    ]
    tables = {name: [] for name in LINE_TABLES.values()}
    line_ids = iter(rng.sample(range(100_000), 5000))
    for path, header in HEADERS.items():
        table = tables.get(LINE_TABLES.get(path.partition("/")[0]))
        if table is not None and "header_only" not in path:
            records = [
                _generate_csv_record(rng, header)
                for _ in range(rng.choice([2, 40, 60]))
            ]
            table += [
                (next(line_ids), path, record) for record in records + records[:2]
            ]
    for unexpected_path in (
        "usage/unlisted.csv",
        "energy/site_energy.csv",
        "elsewhere.csv",
    ):
        tables["usage_lines"].append((next(line_ids), unexpected_path, "1,2"))
    return tables | {
        "csv_files": [(*file, rng.choice(upload_times)) for file in HEADERS.items()]
    }
