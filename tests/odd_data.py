"""Synthetic edge-case data: ties, boundary values, nulls, duplicates and malformed payloads."""

import json
import math
import random
from typing import Any

from tests.builders import (
    SECOND,
    timestamp_at_day,
    make_codeable_concept,
    make_diagnosis,
    make_measurement,
    make_message,
    date_at_day,
    make_prescription,
    make_resource,
    make_visit,
)
from tests.helpers import Rows
from wardlens.program import HRRP

HOT_PATIENT = 2**60 + 1
_PATIENT_IDS = [2**60 + number for number in range(1, 61)]
_PROGRAM_CODES = [
    code for category in HRRP.categories for code in category.snomed_codes
]
_EDGE_CASE_CODES = [None, "", " 88805009", "007", "7", "10", "9", "é", "￿", "😀" * 40]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_EDGE_CASE_TIMESTAMPS = [
    *(None, "", "unknown", "2021", "2021-03", "2021-03-14", "2021-02-30", "2021-13"),
    *(
        "2021-03-14T10:00:00",
        "2021-03-14T10:00Z",
        "2021-03-14T25:00:00Z",
        "2021-03-14\n",
    ),
    *("2021-03-14T23:30:00-08:00", "2021-03-15T02:30:00.250+05:30", " 2021"),
]
# Synthetic payloads, deliberately malformed for these tests.
_MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "\t",
        "null",
        "[]",
        "7",
        '"Patient"',
        "{}",
        '{"resourceType": "Pat',
    ),
    '{"resourceType": "Patient", "id": "x"} trailing',
    '{"resourceType": "Patient", "id": "x"}]',
    '{"resourceType": "Patient", "id": "x"},{}',
    '[{"resourceType": "Patient", "id": "x"}]',
    "{'resourceType': 'Patient', 'id': 'x'}",
    '{"resourceType": "patient", "id": "x"}',
    '{"resourceType": "Patient", "id": ""}',
    '{"resourceType": "Patient", "id": null, "contained": [{"id": "x"}]}',
    '{"resourceType":\n"Patient", "id": "two lines"}',
    '{"resourceType": "\\u0050atient", "\\u0069d": "escaped"}',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate all twelve tables, skewed so one patient has about a third of the clinical records."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_person_id() -> int | None:
        return HOT_PATIENT if rng.random() < 0.33 else pick([*_PATIENT_IDS, None, -5])

    def random_day() -> float | None:
        """Draw a day offset so that gaps fall on or near the 30-, 91- and 365-day boundaries."""
        base = pick(
            [0, 1, 30, 31, 60, 91, 121, 182, 365, 395, 456, 730, 1094, 1095, 1461]
        )
        return None if rng.random() < 0.04 else base + pick([0, 0, 0, SECOND, -SECOND])

    def random_visit(visit_id: int) -> dict[str, Any]:
        start = random_day()
        length_of_stay = pick([None, 0, 0, 1, 1, 30, 0.49, -0.03, -1, -30, -95])
        end = (
            random_day()
            if start is None or length_of_stay is None and rng.random() < 0.3
            else None
        )
        if start is not None and length_of_stay is not None:
            end = start + length_of_stay
        concept_id = pick([9201, 9201, 9201, 9203, 9202, 0, None])
        return make_visit(
            visit_id,
            random_person_id(),
            start,
            end,
            concept_id,
            pick([1, 1, 2, 3, 4, 99, None]),
        )

    def random_measurement(measurement_id: int) -> dict[str, Any]:
        code = pick(["L1", "L1", "L2", "flat", pick(_EDGE_CASE_CODES)])
        value = (
            0.1 if code == "flat" else round(rng.gauss(50, 9) * pick([1] * 20 + [3]), 3)
        )
        return make_measurement(
            measurement_id,
            code,
            pick(_EDGE_CASE_NUMBERS[:4]) if rng.random() < 0.05 else value,
            random_day(),
            person_id=random_person_id(),
            unit_source_value=pick(["mg/dL", "mg/dL", "MG/DL", None]),
        )

    def with_duplicates(rows: Rows) -> Rows:
        rows = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * 20]
        return rng.sample(rows, len(rows))

    def random_code(common_codes: list[str]) -> str | None:
        return pick(
            [
                pick(common_codes),
                pick(common_codes),
                pick(_EDGE_CASE_CODES),
                f"rare {rng.randrange(900)}",
            ]
        )

    record_ids = rng.sample(range(2**62), 1200)
    return {
        "person": [
            {
                "person_id": person_id,
                "gender_concept_id": pick([8507, 8532, 0, None]),
                "year_of_birth": pick(
                    [None, 1930, 1941, 1956, 1960, 1971, 1985, 2007, 2008, 2030]
                ),
                "birth_datetime": timestamp_at_day(pick([None, -9000.01, -4000.99])),
                "race_concept_id": 0,
                "ethnicity_concept_id": 0,
                "person_source_value": f"p{source_id}",
                "gender_source_value": pick(["male", "female", "Male", "", None]),
            }
            for source_id, person_id in enumerate(_PATIENT_IDS[:55], start=5)
        ],
        "death": [
            {
                "person_id": person_id,
                "death_date": date_at_day(random_day()),
                "death_type_concept_id": 0,
            }
            for person_id in _PATIENT_IDS[1::3]
        ],
        "visit_occurrence": with_duplicates(
            [random_visit(record_id) for record_id in record_ids[:700]]
        ),
        "condition_occurrence": with_duplicates(
            [
                make_diagnosis(
                    record_id,
                    random_person_id(),
                    random_code(_PROGRAM_CODES[:11]),
                    random_day(),
                )
                for record_id in record_ids
            ]
        ),
        "drug_exposure": with_duplicates(
            [
                {
                    **make_prescription(
                        record_id,
                        random_person_id(),
                        random_code(["d1", "d2"]),
                        random_day(),
                    ),
                    **_make_drug_end_fields(random_day()),
                }
                for record_id in record_ids
            ]
        ),
        "measurement": with_duplicates(
            [random_measurement(record_id) for record_id in record_ids]
        ),
        "hospitals": [
            {
                "hospital_id": hospital_id,
                "base_drg_revenue": revenue,
                "dual_eligible_pct": pick(
                    [*_EDGE_CASE_NUMBERS, 5.0, 5.0, 12.5, 12.5, 30.0, 41.0, 60.0]
                ),
            }
            for hospital_id, revenue in enumerate(
                [1.0, 85e6, 123456.78, 9e9, *_EDGE_CASE_NUMBERS] * 4
            )
        ],
        "condition_mix": with_duplicates(
            [
                {
                    "hospital_id": hospital_id,
                    "hrrp_category": category,
                    "discharges": pick([None, -3, 0, 1, 80, 800, 800]),
                    "readmission_rate": pick(
                        [*_EDGE_CASE_NUMBERS, 0.1, 0.16, 0.215, 0.235, 0.31, 0.9]
                    ),
                }
                for hospital_id in range(2, 43)
                for category in rng.sample([*HRRP.names, "hf", "Sepsis"], 5)
            ]
        ),
        "interventions": [
            {
                "scenario_id": scenario_id,
                "hrrp_category": pick([*HRRP.names, "hf", None]),
                "relative_reduction": pick([*_EDGE_CASE_NUMBERS, 0.15, 0.15, 1.0, 2.0]),
                "target_rate": pick([*_EDGE_CASE_NUMBERS, None, None, 0.2, 0.7]),
            }
            for scenario_id in range(30)
        ],
        "concept_map": [
            {
                "vocabulary": pick(["SNOMED", "LOINC", "RxNorm", "CVX", "snomed"]),
                "code": pick(["L1", "d1", "007", "", "é", *_PROGRAM_CODES[:5]]),
                "concept_id": pick([None, 0, 11, 12, 13]),
            }
            for _ in range(80)
        ],
        "code_crosswalk": [_make_crosswalk_row(rng) for _ in range(60)],
        "fhir_messages": with_duplicates(_make_messages(rng)),
    }


def _make_drug_end_fields(day: float | None) -> dict[str, Any]:
    return {"drug_exposure_end_date": date_at_day(day)}


def _make_crosswalk_row(rng: random.Random) -> dict[str, Any]:
    icd10 = rng.choice(["I50", "I50.9", "i50", "J44", "É1"])
    mappings = [
        (
            "SNOMED",
            rng.choice([*_PROGRAM_CODES, "007"]),
            "ICD10",
            rng.choice([icd10] * 5 + [None]),
        ),
        (
            "ICD10",
            icd10,
            rng.choice(["HRRP", "hrrp"]),
            rng.choice(["HF", "COPD", "Sepsis", None]),
        ),
    ]
    columns = ["source_vocabulary", "source_code", "target_vocabulary", "target_code"]
    return dict(zip(columns, rng.choice(mappings)))


def _make_messages(rng: random.Random) -> Rows:
    pick = rng.choice

    def random_timestamp() -> str | None:
        return pick(
            [
                pick(_EDGE_CASE_TIMESTAMPS),
                timestamp_at_day(rng.randrange(0, 900, 15)).isoformat(),
            ]
        )

    def random_patient_reference() -> dict[str, str] | None:
        prefix = pick(["Patient/", "Patient/", "urn:uuid:", "", "Patient/Patient/"])
        return pick(
            [
                None,
                {},
                *[{"reference": prefix + pick(["p1", "p1", "P1", "p6", ""])}] * 8,
            ]
        )

    def random_concept() -> Any:
        valid_concept = make_codeable_concept(
            pick([*_PROGRAM_CODES[:6], "L1", "L1", "flat", "d1", "007", " é"]), "second"
        )
        return pick(
            [None, {"coding": []}, {"coding": ["text"]}, "plain", *[valid_concept] * 8]
        )

    def random_fields(resource_type: str) -> dict[str, Any]:
        extensions = [
            {"url": f"x/{name}", "valueString": name} for name in ("race", "ethnicity")
        ]
        references = [
            {},
            *({"reference": ref} for ref in ("Observation/p1", "urn:uuid:p2", "")),
        ]
        quantity = {
            "value": pick([0, 51.5, -2, 1e21, 140, "5", True, None]),
            "unit": "mg/dL",
        }
        supply_duration = {
            "value": pick([7, 1.5, -1, "soon"]),
            "unit": pick(["d", "weeks", "tablets"]),
        }
        return {
            "Patient": {
                "gender": pick(["male", "female", "Male", None]),
                "birthDate": random_timestamp(),
                "deceasedDateTime": random_timestamp(),
                "extension": rng.sample(
                    [*extensions, {"url": "y/race"}, {}], rng.randrange(5)
                ),
                "address": pick(
                    [None, [], [{"city": "Zürich", "postalCode": "007"}, {}]]
                ),
            },
            "Encounter": {
                "class": pick(
                    [None, *({"code": name} for name in ("IMP", "EMER", "AMB", "imp"))]
                ),
                "period": pick(
                    [
                        "soon",
                        *[{"start": random_timestamp(), "end": random_timestamp()}] * 9,
                    ]
                ),
            },
            "Condition": {
                "code": random_concept(),
                "onsetDateTime": random_timestamp(),
                "abatementDateTime": random_timestamp(),
            },
            "Procedure": {
                "code": random_concept(),
                "performedDateTime": random_timestamp(),
                "valueQuantity": quantity,
            },
            "MedicationRequest": {
                "medicationCodeableConcept": random_concept(),
                "authoredOn": random_timestamp(),
                "dispenseRequest": {"expectedSupplyDuration": supply_duration},
            },
            "Observation": {
                "code": random_concept(),
                "effectiveDateTime": random_timestamp(),
                "valueQuantity": quantity,
            },
            "DiagnosticReport": {
                "code": random_concept(),
                "issued": random_timestamp(),
                "result": pick([None, rng.choices(references, k=rng.randrange(5))]),
            },
            "Immunization": {
                "vaccineCode": random_concept(),
                "occurrenceDateTime": random_timestamp(),
            },
        }[resource_type]

    resource_types = [
        "Patient",
        "Procedure",
        "MedicationRequest",
        "DiagnosticReport",
        "Immunization",
    ]
    payloads = list(_MALFORMED_PAYLOADS)
    for _ in range(700):
        resource_type = pick(
            [*resource_types, *["Encounter", "Condition", "Observation"] * 2]
        )
        resource = make_resource(
            resource_type,
            pick(["p1", "P1", *(f"p{rng.randrange(40)}" for _ in range(6))]),
            pick([None, 1, 2, 2, 3]),
            subject=random_patient_reference(),
            patient=random_patient_reference(),
            status=pick(["final", " Final", None]),
            **random_fields(resource_type),
        )
        payloads.append(
            json.dumps(resource, sort_keys=pick([0, 1]), ensure_ascii=pick([0, 1]))
        )
    senders = ["ehr-a", "EHR-A", "007", "a b+c/d=e%20", "näme", ""]
    return [
        make_message(message_id, payload, rng.randrange(90), pick(senders))
        for message_id, payload in enumerate(payloads)
    ]
