"""Parse raw FHIR messages and select the current version of each resource.

Each payload is parsed once into a variant, and the declared fields are extracted independently. A
field with an unexpected type becomes null without affecting the others, and unused fields add no
cost. Only payloads that look like JSON objects but fail Spark's parser fall back to a Python UDF,
which validates them without that parser's limits.
"""

import operator
from functools import cache, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions import json_repair
from wardlens.functions.keys import extract_reference_id
from wardlens.functions.labels import first_match
from wardlens.functions.times import parse_fhir_timestamp, to_utc_date
from wardlens.plans.frames import latest_per_key
from wardlens.plans.lookups import KeySet, salted_join
from wardlens.sources.fhir_schema import (
    COMMON_FIELDS,
    RESOURCES,
    get_declared_field_names,
)

RESOURCE_KEY = ["resource_type", "resource_id"]
VERSION_ORDER = ["last_updated", "message_id"]
QUARANTINE_COLUMNS = ["message_id", "source_system", "received_at", "reason", "payload"]

_TEXT_FIELDS = (
    "patient_id",
    "code",
    "start_time",
    "end_time",
    "last_updated",
    "status",
)

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(json_repair)


def parse_messages(messages: DataFrame, *resource_types: str) -> DataFrame:
    """Add the parsed payload fields to each row, plus a rejection ``reason`` if it is invalid.

    The first matching reason is used: ``malformed`` (the payload isn't a single complete JSON
    object), ``unsupported_type`` or ``missing_id``. There are no other rejection reasons. If
    ``resource_types`` is given, type-specific fields are extracted only for those types. Supports
    streaming DataFrames.
    """
    resource_types = resource_types or tuple(RESOURCES)
    resource_type = F.col("resource_type")
    resource_id = F.col("resource_id")
    reason = first_match(
        [
            (F.col("document").isNull(), "malformed"),
            (
                resource_type.isNull() | ~resource_type.isin(*RESOURCES),
                "unsupported_type",
            ),
            (resource_id.isNull() | (resource_id == ""), "missing_id"),
        ]
    )
    return (
        _with_parsed_document(messages)
        .withColumns({"reason": reason, **_raw_field_columns(resource_types)})
        .withColumns(
            {name: F.expr(_variant_to_text_sql(name)) for name in _TEXT_FIELDS}
        )
        .withColumns(_normalized_field_columns(resource_types))
        .drop("document", "quantity", "extension")
    )


def parse_valid_messages(messages: DataFrame, *resource_types: str) -> DataFrame:
    """Parse messages and keep the valid ones, optionally restricted to ``resource_types``.

    A matching payload must contain either the type name or a Unicode escape, so a substring
    prefilter skips most other payloads before any JSON is parsed.
    """
    if not resource_types:
        return parse_messages(messages).filter(F.col("reason").isNull())
    search_terms = [*(f'"{name}"' for name in resource_types), "\\u00"]
    is_candidate = reduce(
        operator.or_, (F.col("payload").contains(term) for term in search_terms)
    )
    parsed = parse_messages(messages.filter(is_candidate), *resource_types)
    return parsed.filter(
        F.col("reason").isNull() & F.col("resource_type").isin(*resource_types)
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated rejected messages with their original payload and reason."""
    return (
        parsed.filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
        .distinct()
    )


def nullify_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Null out the large ``payload`` column on valid rows, since only the quarantine needs it."""
    return parsed.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def select_current_versions(parsed: DataFrame) -> DataFrame:
    """Return each resource's latest version by update time, breaking ties by highest message id.

    Arrival order doesn't matter, and null fields aren't backfilled from older versions.
    """
    versions = parsed.filter(F.col("reason").isNull()).drop(*QUARANTINE_COLUMNS[1:])
    return latest_per_key(versions, RESOURCE_KEY, VERSION_ORDER)


def parse_current_resources(messages: DataFrame, *resource_types: str) -> DataFrame:
    """Parse raw messages into current versions, optionally restricted to ``resource_types``."""
    return select_current_versions(parse_valid_messages(messages, *resource_types))


def summarize_resource_history(messages: DataFrame) -> DataFrame:
    """Return each resource's current message, patient and distinct message count."""
    current = F.max(F.struct(*VERSION_ORDER, "patient_id"))
    return (
        parse_valid_messages(messages)
        .select(*RESOURCE_KEY, *VERSION_ORDER, "patient_id")
        .distinct()
        .groupBy(*RESOURCE_KEY)
        .agg(
            *(
                current[name].alias(name)
                for name in ("patient_id", "message_id", "last_updated")
            ),
            F.count("*").alias("message_count"),
        )
    )


def lookup_stored_versions(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return each incoming resource's latest version in ``history``, without shuffling the rest."""
    incoming_keys = KeySet(incoming.select(*RESOURCE_KEY), RESOURCE_KEY)
    return latest_per_key(incoming_keys.rows_in(history), RESOURCE_KEY, VERSION_ORDER)


def filter_newer_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the ``versions`` that are newer than their row in ``stored`` or have no stored row."""
    stored_versions = stored.select(
        *RESOURCE_KEY, F.struct(*VERSION_ORDER).alias("stored_version")
    )
    is_stale = F.struct(*VERSION_ORDER) <= F.col("stored_version")
    newer = versions.join(stored_versions, RESOURCE_KEY, "left").filter(
        ~is_stale.eqNullSafe(True)
    )
    return newer.select(*versions.columns)


def filter_by_type(resources: DataFrame, resource_type: str) -> DataFrame:
    """Return the resources of the given type."""
    return resources.filter(F.col("resource_type") == resource_type)


def build_patient_table(resources: DataFrame) -> DataFrame:
    """Return the demographics and first address of each current Patient."""
    address = F.get("address", 0)
    return filter_by_type(resources, "Patient").select(
        "resource_id",
        F.col("code").alias("gender"),
        to_utc_date("start_time").alias("birth_date"),
        "race",
        "ethnicity",
        address["city"].alias("city"),
        address["state"].alias("state"),
        address["postalCode"].alias("postal_code"),
        F.zeroifnull(F.array_size("address")).cast("bigint").alias("address_count"),
    )


def explode_report_results(resources: DataFrame) -> DataFrame:
    """Return one row per result of each current report, joined to the current observation.

    A report without results keeps one row, at position 0. The join is salted to handle skew, since
    any number of reports may reference the same observation or have a null join key.
    """
    exploded = filter_by_type(resources, "DiagnosticReport").select(
        "*", F.posexplode_outer("result").alias("position", "link")
    )
    report_results = exploded.select(
        F.col("resource_id").alias("report_id"),
        F.zeroifnull(F.col("position") + 1).cast("bigint").alias("result_position"),
        "patient_id",
        F.col("code").alias("report_code"),
        F.col("start_time").alias("issued"),
        extract_reference_id(F.col("link"), "Observation").alias("observation_id"),
    )
    observations = filter_by_type(resources, "Observation").select(
        F.col("resource_id").alias("observation_id"),
        "message_id",
        "code",
        "value",
        "unit",
    )
    return salted_join(report_results, observations, ["observation_id"], "left").select(
        *report_results.columns,
        F.col("message_id").isNotNull().alias("resolved"),
        F.col("code").alias("observation_code"),
        "value",
        "unit",
    )


def _with_parsed_document(messages: DataFrame) -> DataFrame:
    """Add the payload's type, id and ``document``, which is null if the payload is malformed.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array followed by its own hash as a sentinel. The sentinel is the second element
    only if the payload is a single value.
    """
    payload = F.col("payload")
    sentinel = F.xxhash64(payload).cast("string")

    def parse_with_sentinel(text: Column) -> Column:
        return F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
        )

    trimmed = F.btrim(payload, F.lit(" \t\r\n"))
    is_object = trimmed.startswith("{") & trimmed.endswith("}")
    is_single_value = F.try_variant_get("document", "$[1]", "string") == sentinel
    unparsed_payload = F.when(F.col("document").isNull() & is_object, payload)
    # The explode blocks predicate pushdown, which would duplicate the parsing in later filters.
    parsed = messages.withColumn(
        "document", F.explode(F.array(parse_with_sentinel(payload)))
    ).withColumn(
        "document",
        F.explode(
            F.array(
                F.coalesce(
                    "document",
                    parse_with_sentinel(_extract_declared_json(unparsed_payload)),
                )
            )
        ),
    )
    header = F.struct(
        F.when(is_single_value & is_object, F.col("document")).alias("document"),
        _read("resourceType", "string").alias("resource_type"),
        _read("id", "string").alias("resource_id"),
    )
    return parsed.select(*messages.columns, F.inline(F.array(header)))


def _extract_declared_json(unparsed_payload: Column) -> Column:
    """Prune each well-formed payload to its declared fields, as JSON that Spark can parse."""
    field_names = get_declared_field_names()

    @F.arrow_udf("string")
    def prune_payloads(payloads: pa.Array) -> pa.Array:
        texts = payloads.to_numpy(zero_copy_only=False)
        return pa.array(
            [text and json_repair.prune_json(text, field_names) for text in texts],
            pa.string(),
        )

    return prune_payloads(unparsed_payload)


def _read(path: str, data_type: str = "variant") -> Column:
    return F.expr(f"try_variant_get(document, '$[0].{path}', '{data_type}')")


def _variant_to_text_sql(variant: str) -> str:
    """Return SQL that casts a variant to a string, or to null if it is an object or array."""
    is_scalar = f"left(schema_of_variant({variant}), 5) NOT IN ('OBJEC', 'ARRAY')"
    return f"CASE WHEN {is_scalar} THEN try_cast({variant} AS STRING) END"


@cache
def _raw_field_columns(resource_types: tuple[str, ...]) -> dict[str, Column]:
    """Build expressions that extract each declared field from the document exactly once."""
    type_column = F.col("resource_type")
    cases = {name: [] for name in ("patient_id", "code", "start_time", "end_time")}
    nested = {}
    for resource_type in resource_types:
        schema = RESOURCES[resource_type]
        is_type = type_column == resource_type
        cases["patient_id"].append((is_type, _read(schema.patient_path)))
        for name, field in schema.fields().items():
            cases[name].append((is_type, _read(field.path)))
        for field in schema.nested:
            nested[field.column] = F.when(is_type, _read(field.path, field.data_type))
    return {
        **{
            name: first_match(branches).cast("variant")
            for name, branches in cases.items()
        },
        **{field.column: _read(field.path, field.data_type) for field in COMMON_FIELDS},
        **nested,
    }


@cache
def _normalized_field_columns(resource_types: tuple[str, ...]) -> dict[str, Column]:
    """Normalize the ``_raw_field_columns`` fields: references to ids, strings to timestamps, etc."""
    reference = F.col("patient_id")
    quantity = F.col("quantity.value")
    patient_id = F.when(F.col("resource_type") == "Patient", F.col("resource_id")).when(
        ~reference.isin("", "Patient/", "urn:uuid:"),
        extract_reference_id(reference, "Patient"),
    )
    is_number = F.left(F.schema_of_variant(quantity), F.lit(7)).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    columns = {
        "patient_id": patient_id,
        **{
            name: parse_fhir_timestamp(F.col(name))
            for name in ("last_updated", "start_time", "end_time")
        },
        "value": F.when(is_number, quantity.try_cast("double")),
        "unit": F.expr(_variant_to_text_sql("quantity.unit")),
    }
    if "Patient" in resource_types:
        length = F.length("start_time")
        precisions = [
            (length == 4, "year"),
            (length == 7, "month"),
            (length > 7, "day"),
        ]
        columns["birth_precision"] = F.when(
            F.col("resource_type") == "Patient", first_match(precisions)
        )
        columns |= {
            name: _extract_extension(f"/{name}") for name in ("race", "ethnicity")
        }
        columns["address"] = _extract_addresses()
    if "MedicationRequest" in resource_types:
        unit = F.expr(_variant_to_text_sql("supply_duration.unit"))
        columns["supply_duration"] = F.col("supply_duration").withField("unit", unit)
    if "DiagnosticReport" in resource_types:
        columns["result"] = F.expr(
            f"transform(result, entry -> {_variant_to_text_sql('entry.reference')})"
        )
    return columns


def _extract_extension(url_suffix: str) -> Column:
    matching = f"filter(extension, entry -> endswith({_variant_to_text_sql('entry.url')}, '{url_suffix}'))"
    return F.expr(
        f"get(transform({matching}, entry -> {_variant_to_text_sql('entry.valueString')}), 0)"
    )


def _extract_addresses() -> Column:
    lines = f"transform(place.line, line -> {_variant_to_text_sql('line')}) AS line"
    parts = (
        f"{_variant_to_text_sql(f'place.{name}')} AS {name}"
        for name in ("city", "state", "postalCode")
    )
    return F.expr(f"transform(address, place -> struct({lines}, {', '.join(parts)}))")
