"""Field mappings for each supported FHIR R4 resource type.

Every type has a primary code, a start time and an optional end time. Each field maps a JSON path
to a column in the type's flat table. No schema is inferred from the data.
"""

import re
from typing import NamedTuple


class Field(NamedTuple):
    """A field's JSON path in the resource, its target column and its data type.

    Strings are read as variants first, to distinguish them from an object or array at that path.
    """

    path: str
    column: str
    data_type: str = "variant"


class ResourceSchema(NamedTuple):
    """A resource type's code, time and patient mappings, and its ``nested`` arrays and objects.

    ``details`` lists the additional flat table columns derived from these fields.
    """

    code: Field
    start_time: Field
    end_time: Field | None = None
    patient_path: str = "subject.reference"
    nested: tuple[Field, ...] = ()
    details: tuple[str, ...] = ()

    def fields(self) -> dict[str, Field]:
        """Return the declared code and time fields, keyed by the names common to all types."""
        fields_by_name = {
            "code": self.code,
            "start_time": self.start_time,
            "end_time": self.end_time,
        }
        return {name: field for name, field in fields_by_name.items() if field}


# Fields extracted from every resource type.
COMMON_FIELDS = (
    Field("meta.lastUpdated", "last_updated"),
    Field("status", "status"),
    Field("valueQuantity", "quantity", "struct<value: variant, unit: variant>"),
)

_CODE = Field("code.coding[0].code", "code")
_ADDRESS = (
    "struct<line: array<variant>, city: variant, state: variant, postalCode: variant>"
)
_DURATION = "struct<value: double, unit: variant>"

RESOURCES = {
    "Patient": ResourceSchema(
        Field("gender", "gender"),
        Field("birthDate", "birth_date"),
        Field("deceasedDateTime", "deceased_date"),
        patient_path="id",
        nested=(
            Field("address", "address", f"array<{_ADDRESS}>"),
            Field(
                "extension",
                "extension",
                "array<struct<url: variant, valueString: variant>>",
            ),
        ),
        details=("birth_precision", "race", "ethnicity", "address"),
    ),
    "Encounter": ResourceSchema(
        Field("class.code", "class"),
        Field("period.start", "period_start"),
        Field("period.end", "period_end"),
    ),
    "Condition": ResourceSchema(
        _CODE, Field("onsetDateTime", "onset"), Field("abatementDateTime", "abatement")
    ),
    "Procedure": ResourceSchema(_CODE, Field("performedDateTime", "performed_date")),
    "MedicationRequest": ResourceSchema(
        Field("medicationCodeableConcept.coding[0].code", "medication_code"),
        Field("authoredOn", "authored_on"),
        nested=(
            Field(
                "dispenseRequest.expectedSupplyDuration", "supply_duration", _DURATION
            ),
        ),
        details=("supply_duration",),
    ),
    "Observation": ResourceSchema(_CODE, Field("effectiveDateTime", "effective_date")),
    "DiagnosticReport": ResourceSchema(
        _CODE,
        Field("issued", "issued"),
        nested=(Field("result", "result", "array<struct<reference: variant>>"),),
        details=("result",),
    ),
    "Immunization": ResourceSchema(
        Field("vaccineCode.coding[0].code", "vaccine_code"),
        Field("occurrenceDateTime", "occurrence_date"),
        patient_path="patient.reference",
    ),
}


def get_declared_field_names() -> frozenset[str]:
    """Return every JSON key that is read, including the parent keys of nested fields."""
    paths, fields = ["resourceType", "id"], list(COMMON_FIELDS)
    for schema in RESOURCES.values():
        paths.append(schema.patient_path)
        fields += [*schema.fields().values(), *schema.nested]
    struct_field_names = re.findall(
        r"(\w+):", " ".join(field.data_type for field in fields)
    )
    path_segments = re.findall(
        r"[A-Za-z]+", " ".join([*paths, *(field.path for field in fields)])
    )
    return frozenset(struct_field_names + path_segments)
