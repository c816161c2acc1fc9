"""Point-in-time feature tables for the clinical models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.times import (
    MICROS_PER_DAY,
    date_literal,
    to_utc_date,
    utc_midnight,
)
from wardlens.operators.stays import (
    END,
    PATIENT_KEYS,
    START_COLUMN,
    VISIT_COLUMNS,
    filter_dated_visits,
    flag_stays,
    is_acute,
    with_onsets,
)
from wardlens.plans.frames import union_by_name
from wardlens.plans.groups import RegularGroups, apply_per_group, sum_before
from wardlens.program import HRRP, Program

LOOKBACK_DAYS = 365
STAY_FEATURES = [
    "visit_occurrence_id",
    "person_id",
    "hospital_id",
    "age",
    "gender_concept_id",
    "length_of_stay",
    "total_conditions",
    "prior_visits_1yr",
]

# Tie-break order at equal timestamps: diagnoses sort before a stay's lookback events, visits after.
_DIAGNOSIS, _YEAR_BEFORE, _ADMISSION, _VISIT = range(-1, 3)


def readmission_features(
    person: DataFrame, visits: DataFrame, conditions: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Return ``STAY_FEATURES`` and the ``readmitted_30d`` label for all stays, index or not."""
    features = build_flagged_stay_features(person, visits, conditions, program=program)
    return features.select(*STAY_FEATURES, "readmitted_30d")


def build_flagged_stay_features(
    person: DataFrame,
    visits: DataFrame,
    conditions: DataFrame,
    diagnoses: DataFrame | None = None,
    program: Program = HRRP,
) -> DataFrame:
    """Return the rows of ``build_flagged_stays`` with ``STAY_FEATURES`` added.

    A single pass produces both the training rows and the index admissions to score. Visits are
    read and shuffled once for both the lookback features and the flags.
    """
    # Non-acute visits are only counted, so null out their unused columns to reduce shuffle size.
    acute_only_columns = {
        name: F.when(is_acute(), F.col(name)) for name in ("hospital_id", END)
    }
    tagged_visits = _tag_visits(
        filter_dated_visits(visits).withColumns(acute_only_columns),
        is_acute(),
        counted=True,
    )

    def compute_features(patients: RegularGroups) -> DataFrame:
        flagged = flag_stays(
            patients,
            _compute_history_features(patients, tagged_visits, conditions),
            program,
        )
        features = _with_demographics(patients, flagged, person)
        return (
            features
            if diagnoses is None
            else with_onsets(patients, features, diagnoses, program)
        )

    return apply_per_group(
        _union_patient_ids(tagged_visits, conditions), PATIENT_KEYS, compute_features
    )


def build_stay_features(
    stays: DataFrame, person: DataFrame, visits: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute ``STAY_FEATURES`` for the given stays, such as recent discharges."""
    tagged_visits = _tag_visits(stays, True, counted=False).union(
        _tag_visits(filter_dated_visits(visits), False, counted=True)
    )

    def compute_features(patients: RegularGroups) -> DataFrame:
        return _with_demographics(
            patients,
            _compute_history_features(patients, tagged_visits, conditions),
            person,
        )

    return apply_per_group(
        _union_patient_ids(tagged_visits, conditions), PATIENT_KEYS, compute_features
    ).select(*STAY_FEATURES)


def patient_features(
    person: DataFrame,
    visits: DataFrame,
    conditions: DataFrame,
    drugs: DataFrame | None,
    as_of: date,
) -> DataFrame:
    """Compute each person's age and distinct diagnosis, drug and visit counts before ``as_of``.

    ``total_medications`` is omitted if ``drugs`` is None. Records are deduplicated by patient and
    item before counting, which spreads even a heavily skewed patient across all tasks.
    """
    sources = [
        (
            "total_conditions",
            conditions,
            "condition_start_date",
            "condition_source_value",
        ),
        ("total_medications", drugs, "drug_exposure_start_date", "drug_source_value"),
        ("total_visits", visits, "visit_start_date", "visit_occurrence_id"),
    ]
    features = person.select(
        *PATIENT_KEYS, (as_of.year - F.col("year_of_birth")).alias("age")
    )
    for feature_name, records, date_column, item_column in sources:
        if records is not None:
            prior_records = records.filter(F.col(date_column) < date_literal(as_of))
            counts = prior_records.groupBy(*PATIENT_KEYS).agg(
                F.count_distinct(item_column).alias(feature_name)
            )
            features = features.join(counts, PATIENT_KEYS, "left").fillna(
                {feature_name: 0}
            )
    return features


def _union_patient_ids(*tables: DataFrame) -> DataFrame:
    return union_by_name(table.select(*PATIENT_KEYS) for table in tables).filter(
        "person_id IS NOT NULL"
    )


def _tag_visits(
    visits: DataFrame, needs_features: Column | bool, counted: bool
) -> DataFrame:
    """Flag whether each visit needs features and whether it counts as a prior visit for others."""
    flags = [F.lit(needs_features).alias("described"), F.lit(counted).alias("counted")]
    return visits.select(*VISIT_COLUMNS, *flags)


def _compute_history_features(
    patients: RegularGroups, tagged_visits: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute history features for each distinct ``described`` visit without joining its history.

    Running counts of visits and first diagnoses are computed over each patient's timeline. Both
    counts are read at the visit's start, and the visit count is also read one year earlier.
    """
    start = F.unix_micros(START_COLUMN)
    kind = F.col("kind")
    admission_time = F.when(F.col("described"), start)
    event_times = F.array(
        admission_time - LOOKBACK_DAYS * MICROS_PER_DAY,
        admission_time,
        F.when(F.col("counted"), start),
    )
    visit_events = (
        patients.rows_of(tagged_visits)
        .distinct()
        .select(*VISIT_COLUMNS, F.posexplode(event_times).alias("kind", "instant"))
        .filter(F.col("instant").isNotNull())
    )
    onset = F.unix_micros(utc_midnight("condition_start_date")).alias("onset")
    first_diagnoses = (
        patients.rows_of(
            conditions.select(*PATIENT_KEYS, "condition_source_value", onset).dropna()
        )
        .groupBy(*PATIENT_KEYS, "condition_source_value")
        .agg(F.min("onset").alias("instant"))
        .select(*PATIENT_KEYS, "instant", F.lit(_DIAGNOSIS).alias("kind"))
    )
    timeline = patients.running(
        union_by_name([visit_events, first_diagnoses]),
        ["instant", "kind", "visit_occurrence_id"],
        visited=sum_before((kind == _VISIT).cast("bigint")),
        diagnosed=sum_before((kind == _DIAGNOSIS).cast("bigint")),
    )
    return (
        timeline.filter(kind.isin(_YEAR_BEFORE, _ADMISSION))
        .groupBy(*VISIT_COLUMNS)
        .agg(
            F.max("diagnosed").alias("total_conditions"),
            (F.max("visited") - F.min("visited")).alias("prior_visits_1yr"),
        )
    )


def _with_demographics(
    patients: RegularGroups, stays: DataFrame, person: DataFrame
) -> DataFrame:
    demographics = person.select(*PATIENT_KEYS, "year_of_birth", "gender_concept_id")
    return patients.attach(stays, demographics).withColumns(
        {
            "age": F.year(to_utc_date(START_COLUMN)) - F.col("year_of_birth"),
            "length_of_stay": F.datediff(
                to_utc_date(END), to_utc_date(START_COLUMN)
            ).cast("bigint"),
        }
    )
