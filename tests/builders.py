"""Builders for small test tables. All patients, messages and values are synthetic."""

import json
import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.helpers import Rows
from wardlens.concepts import INPATIENT
from wardlens.sources.schemas import TABLES, full_schema

DAY_ZERO = datetime(2021, 1, 1, tzinfo=timezone.utc)
SECOND = 1 / 86_400
HF_CODE = "88805009"
OTHER_HF_CODE = "84114007"
COPD_CODE = "13645005"


def timestamp_at_day(days: float | None) -> datetime | None:
    """Return the timestamp ``days`` days after ``DAY_ZERO``."""
    return None if days is None else DAY_ZERO + timedelta(seconds=round(days * 86_400))


def date_at_day(days: float | None) -> date | None:
    """Return the UTC date of ``timestamp_at_day(days)``."""
    return None if days is None else timestamp_at_day(days).date()


def make_visit(
    visit_id: int,
    person_id: int | None,
    start_day: float | None,
    end_day: float | None,
    concept_id: int | None = INPATIENT,
    hospital: int | None = 1,
) -> dict[str, Any]:
    """Build a visit row spanning the given day offsets."""
    return {
        "visit_occurrence_id": visit_id,
        "person_id": person_id,
        "visit_concept_id": concept_id,
        "visit_start_date": date_at_day(start_day),
        "visit_start_datetime": timestamp_at_day(start_day),
        "visit_end_date": date_at_day(end_day),
        "visit_end_datetime": timestamp_at_day(end_day),
        "visit_type_concept_id": 0,
        "hospital_id": hospital,
    }


def make_diagnosis(
    record_id: int, person_id: int | None, code: str | None, onset_day: float | None = 0
) -> dict[str, Any]:
    """Build a diagnosis row at the given day offset."""
    return {
        "condition_occurrence_id": record_id,
        "person_id": person_id,
        "condition_start_date": date_at_day(onset_day),
        "condition_type_concept_id": 0,
        "condition_source_value": code,
    }


def make_prescription(
    record_id: int, person_id: int | None, code: str | None, start_day: float | None = 0
) -> dict[str, Any]:
    """Build a prescription row at the given day offset."""
    return {
        "drug_exposure_id": record_id,
        "person_id": person_id,
        "drug_exposure_start_date": date_at_day(start_day),
        "drug_type_concept_id": 0,
        "drug_source_value": code,
    }


def make_measurement(
    record_id: int,
    code: str | None,
    value: float | None,
    day: float | None = 0,
    **overrides: Any,
) -> dict[str, Any]:
    """Build a measurement row at the given day offset."""
    return {
        "measurement_id": record_id,
        "measurement_date": date_at_day(day),
        "value_as_number": value,
        "unit_source_value": "mg/dL",
        "measurement_source_value": code,
        **overrides,
    }


def make_resource(
    kind: str, resource_id: Any, updated_day: float | None = None, **fields: Any
) -> dict:
    """Build a FHIR resource last updated at the given day offset."""
    meta = (
        {}
        if updated_day is None
        else {"meta": {"lastUpdated": timestamp_at_day(updated_day).isoformat()}}
    )
    return {"resourceType": kind, "id": resource_id, **meta, **fields}


def make_codeable_concept(*codes: str) -> dict[str, Any]:
    """Build a FHIR CodeableConcept with one coding per code."""
    return {
        "coding": [{"system": "https://terms.example", "code": code} for code in codes]
    }


def link(patient_id: str) -> dict[str, str]:
    """Build a FHIR reference to a patient."""
    return {"reference": f"Patient/{patient_id}"}


def make_message(
    message_id: int,
    payload: dict | str | None,
    received_day: float = 0,
    source_system: str = "ehr",
) -> dict[str, Any]:
    """Build a message row whose payload is a FHIR resource or raw text."""
    return {
        "message_id": message_id,
        "received_at": timestamp_at_day(received_day),
        "source_system": source_system,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with a table's declared schema; omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), full_schema(table))


def write_table(path: Path, table: str, rows: Rows) -> None:
    """Write rows as one Parquet file with a table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def backdate_file(path: Path, years: int = 1) -> None:
    """Backdate a file's access and modification times to simulate a timestamp-preserving copy."""
    mtime = path.stat().st_mtime - years * 365 * 86_400
    os.utime(path, (mtime, mtime))


def write_dataset(dataset_dir: Path, **tables: Rows) -> str:
    """Write a dataset, creating empty tables for any that are not provided."""
    for table in TABLES:
        write_table(dataset_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(dataset_dir)


def _to_arrow_table(table: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(full_schema(table)))
