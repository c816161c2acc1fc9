"""Tests for FHIR message parsing, validation and versioning, on synthetic and corrupt payloads."""

import json
import random
from datetime import date, datetime

import pytest

from tests.builders import (
    backdate_file,
    make_codeable_concept,
    make_df,
    link,
    make_message,
    make_resource,
    write_dataset,
)
from tests.helpers import assert_same_rows, column_by_key, index_by_key, rows_of
from wardlens.jobs import fhir as jobs
from wardlens.operators import fhir, omop
from wardlens.queries import fhir as queries
from wardlens.sources.store import Store


def make_messages_df(spark, *payloads):
    return make_df(
        spark, "fhir_messages", [make_message(*args) for args in enumerate(payloads)]
    )


def test_reports_first_matching_rejection_reason(spark):
    valid = '{"resourceType": "Patient", "id": "p"}'
    expected = {
        valid: None,
        f" \n{valid}\t": None,
        '{"resourceType": "Patient", "id": "p", "note": 1, "note": 2}': None,
        '{"resourceType": "Patient", "id": " "}': None,
        '{"resourceType": "Condition", "id": 7, "code": 1, "subject": [], "meta": "x"}': None,
        **dict.fromkeys(
            [None, "", "null", f"[{valid}]", valid[:-1], '{"a": NaN}'], "malformed"
        ),
        **dict.fromkeys(
            [valid + suffix for suffix in ("x", "}", "]", ",1", ",1]", valid)],
            "malformed",
        ),
        "{}": "unsupported_type",
        '{"resourceType": "Patient ", "id": "p"}': "unsupported_type",
        '{"ResourceType": "Patient", "id": "p"}': "unsupported_type",
        '{"resourceType": "Goal"}': "unsupported_type",
        '{"resourceType": "Patient", "ID": "p", "meta": {"id": "p"}}': "missing_id",
        '{"resourceType": "Patient", "id": ""}': "missing_id",
    }
    assert (
        column_by_key(
            fhir.parse_messages(make_messages_df(spark, *expected)), "payload", "reason"
        )
        == expected
    )


def test_malformed_detection_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(9)
    fields = {"code": make_codeable_concept("é"), "valueQuantity": {"value": 1.5}}
    valid_payload = json.dumps(make_resource("Observation", "o", 1, **fields))
    tokens = [*'{}[]",:\\ \t\n\x00-+.e0/', "", "null", "\\u00", "\ufeff", "😀"]

    def fuzz_payload():
        text = valid_payload
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.choice(
                [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
            )
            text = text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 1, 5]) :]
        return text

    def is_malformed(text):
        try:
            return not isinstance(json.loads(text), dict)
        except ValueError:
            return True

    expected = {
        text: is_malformed(text) for text in (fuzz_payload() for _ in range(20_000))
    }
    reasons = column_by_key(
        fhir.parse_messages(make_messages_df(spark, *expected)), "payload", "reason"
    )
    assert [
        text for text in expected if (reasons[text] == "malformed") != expected[text]
    ] == []


def test_parses_extreme_numbers_and_wide_or_deeply_nested_payloads(spark):
    def make_observation(number, padding=""):
        header = f'"resourceType": "Observation", "id": "{number}"'
        return f'{{{padding}{header}, "valueQuantity": {{"value": {number}}}}}'

    numbers = [
        "0",
        "-7",
        "1E2",
        "1e-320",
        "1e999",
        "0.1" + "0" * 40 + "1",
        "9" * 30,
        "9" * 60,
    ]
    wide = "".join(f'"{key}{number}": 1, ' for number in range(200) for key in "aZé😀")
    deep = '"deep": ' + "[" * 900 + "]" * 900 + ", "
    payloads = [
        *map(make_observation, numbers),
        make_observation("2.5", wide),
        make_observation("3.5", deep),
    ]
    values = column_by_key(
        fhir.parse_current_resources(make_messages_df(spark, *payloads)),
        "resource_id",
        "value",
    )
    assert values == {number: float(number) for number in [*numbers, "2.5", "3.5"]}


def test_extracts_fields_from_payloads_exceeding_spark_parser_limits(spark):
    def make_report(name, extra):
        fields = make_resource(
            "DiagnosticReport",
            name,
            code=make_codeable_concept("é"),
            result=[link("o")],
        )
        return f'{{"form": {extra}, "status": 1, "status": "final", {json.dumps(fields)[1:]}'

    extras = {
        "long text": '"' + "x" * 21_000_000 + '"',
        "deep": "[" * 1001 + "]" * 1001,
        "deeper": '{"a]": [' * 30_000 + "]}" * 30_000,
        "long number": "9" * 5000,
    }
    malformed = [
        make_report("bad", "[" * 1001 + inner + "]" * 1001)
        for inner in ("1,", "NaN", "]", "}{")
    ]
    parsed_df = fhir.parse_messages(
        make_messages_df(spark, *map(make_report, extras, extras.values()), *malformed)
    ).drop("payload")
    columns = ["resource_id", "reason", "code", "status", "result"]
    actual = [[row[name] for name in columns] for row in rows_of(parsed_df)]
    assert actual[:4] == [[name, None, "é", "final", ["Patient/o"]] for name in extras]
    assert [row[1] for row in actual[4:]] == ["malformed"] * 4
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


@pytest.mark.parametrize(
    "sent", [{"a": 1}, ["a"], '{"a":1}'], ids=["object", "list", "text"]
)
def test_object_or_array_in_string_field_parses_as_null(spark, sent):
    messages_df = make_messages_df(
        spark,
        make_resource(
            "Patient",
            "p",
            gender=sent,
            address=[{"city": sent, "state": "ZH", "postalCode": sent}],
            extension=[{"url": "https://terms.example/race", "valueString": sent}],
        ),
        make_resource(
            "Observation",
            "o",
            status=sent,
            code=make_codeable_concept(sent),
            subject={"reference": sent},
            valueQuantity={"value": 1, "unit": sent},
        ),
    )
    resources_df = fhir.parse_current_resources(messages_df)
    expected = sent if isinstance(sent, str) else None
    (patient,) = rows_of(fhir.build_patient_table(resources_df))
    observation = index_by_key(resources_df, "resource_id")["o"]
    assert [patient[name] for name in ("gender", "city", "postal_code", "race")] == [
        expected
    ] * 4
    assert [observation[name] for name in ("status", "code", "patient_id", "unit")] == [
        expected
    ] * 4
    assert (patient["state"], observation["value"]) == ("ZH", 1)


def test_type_mismatch_does_not_affect_other_fields(spark):
    mistyped_resource = make_resource(
        "Observation",
        "o",
        code={"coding": ["text", {"code": "second"}]},
        subject="Patient/p",
        valueQuantity={"value": "5", "unit": "mg"},
        effectiveDateTime="2021-05-06",
        status="final",
    )
    (row,) = rows_of(
        fhir.parse_current_resources(make_messages_df(spark, mistyped_resource))
    )
    assert (row["code"], row["patient_id"], row["value"]) == (None, None, None)
    assert (row["unit"], row["status"], row["start_time"]) == (
        "mg",
        "final",
        datetime(2021, 5, 6),
    )


def test_current_version_is_latest_update_with_ties_broken_by_highest_message_id(spark):
    messages_df = make_messages_df(
        spark,
        make_resource("Patient", "a", 5, gender="male"),
        make_resource("Patient", "a", 5),
        make_resource("Patient", "a", 4, gender="older"),
        make_resource("Patient", "a", None, gender="undated"),
        make_resource("Encounter", "a", 1),
    )
    duplicated_df = messages_df.union(messages_df)
    history = index_by_key(
        fhir.summarize_resource_history(duplicated_df), "resource_type"
    )
    assert (history["Patient"]["message_id"], history["Patient"]["message_count"]) == (
        1,
        4,
    )
    assert history["Encounter"]["message_count"] == 1
    assert (
        rows_of(fhir.build_patient_table(fhir.parse_current_resources(duplicated_df)))[
            0
        ]["gender"]
        is None
    )


def test_text_prefilter_keeps_unicode_escaped_resource_type(spark):
    messages_df = make_messages_df(
        spark,
        '{"resourceType": "Pati\\u0065nt", "id": "escaped"}',
        make_resource("Encounter", "mentions", note="Patient"),
    )
    assert list(
        index_by_key(
            fhir.parse_current_resources(messages_df, "Patient"), "resource_id"
        )
    ) == ["escaped"]


def test_partial_birth_dates_leave_missing_parts_null(spark):
    expected = {
        "1980": (1980, None, None, None),
        "1980-07": (1980, 7, None, None),
        "1980-07-09": (1980, 7, 9, datetime(1980, 7, 9)),
        "1980-02-30": (None, None, None, None),
    }
    messages_df = make_messages_df(
        spark, *(make_resource("Patient", text, birthDate=text) for text in expected)
    )
    persons = index_by_key(
        omop.person(fhir.parse_current_resources(messages_df)), "person_source_value"
    )
    columns = ["year_of_birth", "month_of_birth", "day_of_birth", "birth_datetime"]
    assert {
        text: tuple(row[column] for column in columns) for text, row in persons.items()
    } == expected


def test_flatten_writes_eight_tables_and_quarantine_idempotently(spark, tmp_path):
    patient = make_resource(
        "Patient",
        "p",
        birthDate="1980-07-09",
        address=[{"city": "Zürich", "postalCode": "007"}],
        extension=[{"url": "https://terms.example/race", "valueString": "race A"}],
    )
    report = make_resource(
        "DiagnosticReport", "r", result=[{"reference": "Observation/o"}]
    )
    messages = [
        make_message(1, patient, 3, "north"),
        make_message(2, report),
        *[make_message(3, "{")] * 2,
    ]
    dataset = write_dataset(tmp_path / "in", fhir_messages=messages)
    target = tmp_path / "out"
    first_run = rows_of(jobs.flatten_messages(spark, dataset, target))
    assert_same_rows(jobs.flatten_messages(spark, dataset, target), first_run)

    store = Store(spark, target)
    assert len(store.names()) == 9
    (stored,) = rows_of(store.read("patient"))
    assert (stored["race"], stored["address"][0]["postalCode"]) == ("race A", "007")
    assert (stored["source_system"], stored["received_at"].date()) == (
        "north",
        date(2021, 1, 4),
    )
    assert json.loads(stored["raw_json"]) == patient
    assert rows_of(store.read("diagnosticreport"))[0]["result"] == ["Observation/o"]
    assert column_by_key(store.read("fhir_quarantine"), "payload", "reason") == {
        "{": "malformed"
    }

    jobs.open_flat_tables(spark, target)
    birth_dates_df = spark.sql("SELECT birth_date FROM patient")
    assert rows_of(birth_dates_df) == [{"birth_date": datetime(1980, 7, 9)}]


def test_export_load_is_idempotent_and_incremental(spark, tmp_path):
    sender_dir = tmp_path / "export" / "sender=north"
    target = str(tmp_path / "loaded")
    sender_dir.mkdir(parents=True)
    line = json.dumps(
        make_resource(
            "Condition", "c", code=make_codeable_concept("1"), subject=link("p")
        )
    )
    long_line = json.dumps(make_resource("Condition", "long", text="x" * 2_000_000))
    (sender_dir / "a.ndjson").write_text(f"{line}\n{line[:20]}\n{long_line}\n{line}\n")

    def load():
        counts = index_by_key(
            jobs.load_export(spark, str(sender_dir.parent), target), "outcome"
        )
        return {
            name: (row["line_count"], row["resource_count"])
            for name, row in counts.items()
        }

    assert load() == load() == {"Condition": (3, 2), "malformed": (1, 0)}
    (sender_dir / "b.ndjson").write_text(line)
    backdate_file(sender_dir / "b.ndjson")
    assert load()["Condition"] == (4, 2)
    (rejected,) = rows_of(Store(spark, target).read(jobs.REJECTED_LINES))
    assert rejected["payload"] == line[:20]
    assert rejected["source_file"].endswith("sender=north/a.ndjson")


def test_byte_order_mark_handling_is_independent_of_line_position(spark, tmp_path):
    bom_line = "\ufeff" + json.dumps(make_resource("Patient", "p"))
    sender_dir = tmp_path / "export" / "sender=north"
    sender_dir.mkdir(parents=True)
    (sender_dir / "joined.ndjson").write_text(
        f"{bom_line}\n{bom_line}\n", encoding="utf-8"
    )
    loaded_df = jobs.load_export(
        spark, str(sender_dir.parent), str(tmp_path / "loaded")
    )
    assert column_by_key(loaded_df, "outcome", "line_count") == {"Patient": 2}

    dataset = write_dataset(
        tmp_path / "in", fhir_messages=[make_message(n, bom_line) for n in range(2)]
    )
    exported_df = queries.fhir_ndjson_load(spark, dataset)
    assert column_by_key(exported_df, "outcome", "line_count") == {"malformed": 2}
