"""End-to-end tests of the monthly job on three small inputs. All rows and scores are synthetic."""

from datetime import date

import pytest

from tests.support import collect_rows, stop_at_commit, write_files
from wattledger.cli import main
from wattledger.errors import InputError
from wattledger.ingest import QUARANTINE, monthly_run
from wattledger.ingest.scores import SCORE_CATALOGUE
from wattledger.plans.aliases.rules import AliasRules
from wattledger.session import settings
from wattledger.sources.csv import read_csv

USAGE = "usage_2026-01-28 (1).csv"
SCORES = "energy_score_data_02_26"
SIMILARITY = "similarity (1)+new.v2"
FILES = {
    "energy.csv": """site,year,kwh,renewable,note
north,2025,10.5,True,"rack ""A"", row 1"
south,2026,NA,False,
west,2026,7.25,True,n/a
east,2026,1,True,one,too many
""",
    USAGE: """usage_id,Date,Model,requests
1,2026-01-26,Llama-3-3-70B-128k,120
2,2026-01-26,gptoss120b,80
3,2026-01-27,gptoss20b,45
4,2026-01-27,/model/deepdml-faster-whisper-large-v3-turbo-ct2,7
5,2026-01-28,Qwen2.5-Coder-32B-Instruct-fp8-W8A16,33
6,2026-01-28,gte-Qwen2-1-5B-instruct,500
7,2025-12-31,Mistral-Small-24B-Instruct-2501-FP8-dynamic,19
8,2025-02-10,dgfip-e5-large,NA
9,not-a-date,unknown-model,3
10,2026-02-30,GPTOSS20B,4
11,,,1
""",
    f"{SCORES}/text_generation.csv": """model,score
meta-llama/Meta-Llama-3-70B,17.5
openai/gpt-oss-20b,2.25
Qwen/Qwen2.5-Coder-32B-Instruct,6.0
openai/gpt-oss-20b/main,1.0
""",
    f"{SCORES}/reasoning.csv": """score,model,stars
80.5,openai/gpt-oss-120b,2
20.0,openai/gpt-oss-20b,4
""",
    f"{SCORES}/{SIMILARITY}.csv": """model,score
intfloat/e5-large,0.5
bare-name,0.25
""",
}
EXPECTED_LINKS = [
    (1, "Meta-Llama-3-70B", "text_generation", 17.5),
    (2, "gpt-oss-120b", "reasoning", 80.5),
    (3, "gpt-oss-20b", "reasoning", 20.0),
    (3, "gpt-oss-20b", "text_generation", 2.25),
    (4, "faster-whisper-large-v3-turbo-ct2", None, None),
    (5, "Qwen2.5-Coder-32B-Instruct", "text_generation", 6.0),
    (6, "gte-Qwen2-1.5B-instruct", None, None),
    (7, "Mistral-Small-24B-Instruct-2501", None, None),
    (8, "e5-large", SIMILARITY, 0.5),
    (9, None, SIMILARITY, 0.25),
    (10, None, SIMILARITY, 0.25),
    (11, None, SIMILARITY, 0.25),
]
MONTH = date(2026, 2, 1)


@pytest.fixture
def run(open_store, tmp_path):
    def run_job(files=FILES, as_of=date(2026, 1, 15), **options):
        root = write_files(tmp_path / "in", files)
        inputs = f"{root}/energy.csv", f"{root}/{USAGE}", root
        return monthly_run.run_month(
            open_store(), *inputs, MONTH, as_of=as_of, **options
        )

    return run_job


def test_all_outputs(run, open_store):
    assert collect_rows(run()) == [(3, 5, 11, 7, 2, 12, 3, False, None)]
    store = open_store()
    columns = ["site", "year", "kwh", "renewable", "note"]
    assert collect_rows(store.read(monthly_run.ENERGY_PROFILE)) == [
        (*col, 3, 5) for col in enumerate(columns)
    ]
    catalogue = store.read(SCORE_CATALOGUE)
    assert collect_rows(catalogue.where("model_name IS NULL"), "company", "stars") == [
        ("bare-name", None)
    ]
    enriched = store.read(monthly_run.ENRICHED_USAGE)
    assert (
        collect_rows(enriched, "usage_id", "aie_name", "type", "score")
        == EXPECTED_LINKS
    )
    assert collect_rows(enriched.where("Date IS NULL"), "usage_id") == [
        (9,),
        (10,),
        (11,),
    ]
    assert collect_rows(
        enriched.where("usage_id = 2"), "Model", "model_y", "task", "requests", "stars"
    ) == [("gptoss120b", "openai/gpt-oss-120b", "Reasoning", 80, 2)]
    assert collect_rows(store.read(QUARANTINE), "reason", "line_text") == [
        ("over_long", "east,2026,1,True,one,too many"),
        ("several_slashes", "openai/gpt-oss-20b/main,1.0"),
    ]


def test_stale_data_logs_warning_and_rerun_after_failure_is_idempotent(
    run, open_store, caplog
):
    assert not run(as_of=date(2025, 12, 1)).first().is_stale
    with stop_at_commit():
        run()
    summary = run(as_of=date(2026, 2, 15)).first()
    assert summary.is_stale and "energy_score_data_MM_YY" in summary.message
    assert summary.message in caplog.text
    assert open_store().read(monthly_run.ENRICHED_USAGE).count() == len(EXPECTED_LINKS)


@pytest.mark.parametrize(
    ("own_urls", "link"), [(False, (None, 0.25)), (True, ("own-model", 9.0))]
)
def test_source_task_and_url_are_preserved_but_only_used_for_linking_when_enabled(
    run, open_store, own_urls, link
):
    usage = (
        "Date,Model,Task,HF_URL\n,own,Own,x/own-model\n,gptoss120b,Own,x/own-model\n"
    )
    files = {USAGE: usage, f"{SCORES}/own.csv": "model,score\nx/own-model,9\n"}
    assert run(FILES | files, own_urls=own_urls).first().unmatched_rows == 0
    enriched = open_store().read(monthly_run.ENRICHED_USAGE)
    assert collect_rows(enriched, "Task", "HF_URL", "aie_name", "score") == [
        ("Own", "x/own-model", *link),
        (
            "Reasoning",
            "https://huggingface.co/openai/gpt-oss-120b",
            "gpt-oss-120b",
            80.5,
        ),
    ]


def test_custom_date_formats_and_match_flag_name_collision(run, open_store):
    files = FILES | {USAGE: "Date,Model,has_score\n2026/01/05,gptoss120b,maybe\n"}
    assert run(files).first().is_stale
    assert not run(files, date_formats=["yyyy/MM/dd"]).first().is_stale
    enriched = open_store().read(monthly_run.ENRICHED_USAGE)
    assert collect_rows(enriched, "has_score", "has_score_") == [("maybe", True)]


def test_footprint_statement_deduplicates_records(spark, open_store, tmp_path):
    readings = [
        "n,2026-01-02,1,100,",
        "n,2026-01-02,1,100,NA",
        "n,2026-01-03,3,200,",
        ",,,,,",
    ]
    usage = ["1,n,2026-01-05,gptoss120b,2000"] * 2 + ["2,n,2026-01-05,other,5"]
    files = {
        "energy.csv": "\n".join(["site,read_on,kwh,co2_g_per_kwh,note", *readings]),
        USAGE: "\n".join(["usage_id,site,Date,Model,requests", *usage]),
    }
    root = write_files(tmp_path / "in", FILES | files)
    inputs = [
        "--energy",
        f"{root}/energy.csv",
        "--usage",
        f"{root}/{USAGE}",
        "--scores",
        root,
    ]
    command = [
        "statement",
        *inputs,
        "--month",
        "2026-02",
        "--output",
        open_store().path,
    ]
    assert main(command, spark) == 0
    (statement,) = collect_rows(open_store().read("footprint_statement"))
    assert statement[:2] == ("n", date(2026, 1, 1))
    assert statement[2:] == pytest.approx((2005, 2000, 0.161, 4, 175, 0.161 * 175, 700))
    assert collect_rows(open_store().read(QUARANTINE), "reason") == [
        ("over_long",),
        ("several_slashes",),
    ]


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_required_columns_are_resolved_case_sensitively(
    spark, run, open_store, case_sensitive
):
    mixed_case_files = {
        USAGE: "model,date,Model,Date\ngptoss20b,2020-01-01,gptoss120b,2026-01-01\n",
        f"{SCORES}/a.csv": "Model,score\nx/gpt-oss-120b,1\n",
    }
    with settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        assert not run(FILES | mixed_case_files).first().is_stale
    assert collect_rows(open_store().read(monthly_run.ENRICHED_USAGE), "score") == [
        (80.5,)
    ]


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (
            {name: text for name, text in FILES.items() if name != "energy.csv"},
            "energy.csv",
        ),
        ({name: text for name, text in FILES.items() if SCORES not in name}, SCORES),
        (FILES | {USAGE: "Date,model\n"}, "column Model"),
        (FILES | {USAGE: "date,Model\n"}, "column Date"),
        (
            {name: text.replace("model,", "id,") for name, text in FILES.items()},
            "column model",
        ),
    ],
)
def test_missing_input_or_column_fails_the_run(run, open_store, files, complaint):
    with pytest.raises(InputError, match=complaint):
        run(files)
    assert open_store().version == 0


def test_energy_types_are_inferred(spark, tmp_path):
    text = FILES["energy.csv"].removesuffix("east,2026,1,True,one,too many\n")
    energy = read_csv(
        spark, write_files(tmp_path, {"energy.csv": text}) + "/energy.csv"
    )
    assert [dtype for _, dtype in energy.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert collect_rows(energy)[0] == ("north", 2025, 10.5, True, 'rack "A", row 1')


def test_link_files_with_explicit_schemas(spark, open_store, tmp_path):
    root = write_files(tmp_path / "in", FILES)
    rules = AliasRules.starter(spark)
    linked = monthly_run.link_files(open_store(), f"{root}/{USAGE}", root, MONTH, rules)
    assert (
        collect_rows(linked, "usage_id", "aie_name", "type", "score") == EXPECTED_LINKS
    )
    assert collect_rows(open_store().read(QUARANTINE), "reason") == [
        ("several_slashes",)
    ]


def test_cli_runs_monthly_job_with_rules_file(spark, open_store, tmp_path):
    rules = {"rules.csv": "model,task,hf_url\nunknown-model,Other,x/e5-large\n"}
    root = write_files(tmp_path / "in", FILES | rules)
    arguments = [
        "run",
        "--output",
        open_store().path,
        "--scores",
        root,
        "--month",
        "2026-02",
    ]
    arguments += [
        "--usage",
        f"{root}/{USAGE}",
        "--rules",
        f"{root}/rules.csv",
        "--energy",
    ]
    assert main([*arguments, f"{root}/absent.csv"], spark) == 1
    assert main([*arguments, f"{root}/energy.csv"], spark) == 0
    enriched = open_store().read(monthly_run.ENRICHED_USAGE)
    assert collect_rows(enriched.where("task IS NOT NULL"), "usage_id", "score") == [
        (9, 0.5)
    ]
