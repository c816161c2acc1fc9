"""Tests for the command-line interface."""

import inspect

import pytest

from wardlens import cli


def test_query_command_prints_and_saves_result(spark, small_dataset, tmp_path, capsys):
    cli.main(
        ["query", small_dataset, "age_distribution", "--save", str(tmp_path / "bands")]
    )
    assert "Senior (65+)" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "bands")).count() == 4


def test_sql_command_can_query_omop_views(spark, small_dataset, capsys):
    cli.main(
        [
            "sql",
            small_dataset,
            "SELECT max(visit_concept_id) FROM omop_visit_occurrence",
        ]
    )
    assert "9203" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "flatten in out",
        "load-export in out",
        "deploy-omop in out --database omop",
        "refresh-omop in out --loads 4 --stop-on-collision",
        "savings in out --chart-target web --rate-steps 3 --revenue-steps 2 --dry-run",
        "eras in out --gap-days 60 --database omop",
        "characterize in out",
        "surfaces in out penalties",
        'annual-penalties in out --year 2024 --national-rates {"2024":{"HF":0.2}}',
        "icd10-penalties in out --crosswalk codes",
        "peer-penalties in out --borders 12 24.5",
        'plan-savings in out --plans {"1":[3,7]}',
        "score-feed in out models --as-of 2025-06-01",
        "projected-alerts in out models --threshold 1.1",
        "feed-penalty in out --revenue 5e7",
        'hospital-reports in out --national-rates {"HF":0.2} --costs {"HF":1}',
        "deploy-models in out --as-of 2025-06-01 --mortality-as-of 2024-06-01",
        'savings in out --per-hospital --national-rates {"HF":0.2}',
        "score in out models --as-of 2025-06-01",
        "worklists in out --size 5 --model-store models",
        "stream-discharge-risk landing out in models --files-per-batch 2",
    ],
)
def test_parsed_arguments_match_job_signature(line):
    arguments = vars(cli.build_parser().parse_args(line.split()))
    job = arguments.pop("job")
    del arguments["show"]
    inspect.signature(job).bind("session", **arguments)


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "in", "read_table"])
    assert "invalid choice" in capsys.readouterr().err
