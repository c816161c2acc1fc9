"""Population-level summaries of patients, visits, diagnoses and prescriptions.

Input rows are not deduplicated, except where visits are sequenced for readmission flags. Codes
are matched exactly, and null codes form their own group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.concepts import EMERGENCY, INPATIENT, VISIT_NAMES
from wardlens.functions.labels import bucketize, map_values
from wardlens.functions.numbers import rounded_mean, rounded_ratio
from wardlens.functions.times import format_year_month
from wardlens.plans.frames import merge_salt
from wardlens.plans.groups import RegularGroups, min_before, apply_per_group

# Age bins keyed by exclusive upper bound, each with a fallback label for all other ages.
LIFE_STAGE_BINS = {
    18: "Pediatric (<18)",
    40: "Young Adult (18-39)",
    65: "Middle Age (40-64)",
}
OLDEST_LIFE_STAGE_LABEL = "Senior (65+)"
ADMISSION_AGE_BINS = {50: "<50", 65: "50-64", 80: "65-79"}
OLDEST_ADMISSION_AGE_LABEL = "80+"


def demographics(person: DataFrame, as_of_year: int) -> DataFrame:
    """Return patient counts and age statistics by gender, largest group first."""
    age = as_of_year - F.col("year_of_birth")
    return (
        person.groupBy(F.col("gender_source_value").alias("gender"))
        .agg(
            F.count("*").alias("patient_count"),
            rounded_mean(age, 1).alias("avg_age"),
            F.min(age).alias("min_age"),
            F.max(age).alias("max_age"),
        )
        .orderBy(F.desc("patient_count"), "gender")
    )


def age_distribution(person: DataFrame, as_of_year: int) -> DataFrame:
    """Count patients by life stage. A null birth year falls in the oldest bin."""
    life_stage = bucketize(
        as_of_year - F.col("year_of_birth"), LIFE_STAGE_BINS, OLDEST_LIFE_STAGE_LABEL
    )
    return (
        person.groupBy(life_stage.alias("age_group"))
        .agg(F.count("*").alias("patient_count"))
        .orderBy("age_group")
    )


def visit_type_distribution(visits: DataFrame) -> DataFrame:
    """Return visit and patient counts and mean length of stay in calendar days by visit concept."""
    visit_type = map_values("visit_concept_id", VISIT_NAMES, "Other").alias(
        "visit_type"
    )
    return (
        visits.groupBy("visit_concept_id")
        .agg(
            visit_type,
            F.count("*").alias("visit_count"),
            _count_unique_patients(),
            rounded_mean(F.datediff("visit_end_date", "visit_start_date"), 1).alias(
                "avg_los_days"
            ),
        )
        .orderBy(F.desc("visit_count"), "visit_concept_id")
    )


def visit_volume_terms(weight: Column | int = 1) -> list[Column]:
    """Return columns for a visit's month and its contribution to the three monthly counts."""
    concept_id = F.col("visit_concept_id")
    increment = F.lit(weight).cast("bigint")
    return [
        format_year_month("visit_start_date").alias("month"),
        increment.alias("visit_count"),
        F.when(concept_id == INPATIENT, increment).otherwise(0).alias("inpatient"),
        F.when(concept_id == EMERGENCY, increment).otherwise(0).alias("emergency"),
    ]


def sum_by_month(terms: DataFrame) -> DataFrame:
    """Sum the ``visit_volume_terms`` counts by month."""
    return terms.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in terms.columns[1:])
    )


def monthly_visit_volume(visits: DataFrame) -> DataFrame:
    """Count total, inpatient and emergency visits by start month."""
    return sum_by_month(visits.select(*visit_volume_terms())).orderBy("month")


def next_admission_flags(visits: DataFrame, window_days: int = 30) -> DataFrame:
    """Flag each distinct inpatient visit if the next one starts within ``window_days`` of its end.

    This is the simple readmission rule: it compares calendar dates, has no washout period, ignores
    emergency visits and counts overlapping visits as readmissions.
    """
    inpatient_visits = visits.filter(
        (F.col("visit_concept_id") == INPATIENT)
        & F.col("person_id").isNotNull()
        & F.col("visit_start_date").isNotNull()
    )
    order_cols = ["visit_start_date", "visit_start_datetime", "visit_occurrence_id"]

    def add_next_start(groups: RegularGroups) -> DataFrame:
        deduplicated_df = groups.rows_of(
            inpatient_visits.select("person_id", *order_cols, "visit_end_date")
        ).distinct()
        descending_order = [F.desc(name) for name in order_cols]
        return groups.running(
            deduplicated_df,
            descending_order,
            next_start=min_before(F.col("visit_start_date")),
        )

    readmitted = F.when(
        F.datediff("next_start", "visit_end_date") <= window_days, 1
    ).otherwise(0)
    return apply_per_group(inpatient_visits, ["person_id"], add_next_start).select(
        "visit_occurrence_id",
        "person_id",
        "visit_start_date",
        readmitted.alias("readmitted"),
    )


def next_admission_rate(visits: DataFrame, window_days: int = 30) -> DataFrame:
    """Return a single row with the inpatient readmission rate under the simple rule."""
    return next_admission_flags(visits, window_days).agg(
        F.count("*").alias("total_discharges"),
        F.count_if(F.col("readmitted") == 1).alias("readmissions_30d"),
        rounded_mean(F.col("readmitted") * 100, 1).alias("readmission_rate_pct"),
    )


def readmission_by_age(
    visits: DataFrame, person: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return the simple readmission rate by age at admission, for patients in ``person``."""
    # Pre-aggregate by patient and year so that patients with many visits don't skew the join.
    yearly_counts = (
        next_admission_flags(visits, window_days)
        .groupBy("person_id", F.year("visit_start_date").alias("year"))
        .agg(F.count("*").alias("visits"), F.sum("readmitted").alias("readmitted"))
    )
    age_group = bucketize(
        F.col("year") - F.col("year_of_birth"),
        ADMISSION_AGE_BINS,
        OLDEST_ADMISSION_AGE_LABEL,
    )
    return (
        yearly_counts.join(person, "person_id")
        .groupBy(age_group.alias("age_group"))
        .agg(
            F.sum("visits").alias("discharges"),
            rounded_ratio(F.sum("readmitted") * 100, F.sum("visits"), 1).alias(
                "readmit_rate_pct"
            ),
        )
        .orderBy("age_group")
    )


def condition_prevalence(
    conditions: DataFrame, person: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` diagnoses by distinct patients, with the percentage of all persons."""
    population_size = person.agg(F.count("*")).scalar()
    prevalence_pct = rounded_ratio(
        F.col("unique_patients") * 100, F.col("population"), 1
    )
    return (
        _count_by_code(
            conditions, "condition_source_value", "snomed_code", "occurrences"
        )
        .orderBy(F.desc("unique_patients"), "snomed_code")
        .limit(top_n)
        .withColumn("population", population_size)
        .withColumn("prevalence_pct", prevalence_pct)
        .drop("population")
    )


def condition_frequency(conditions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequently recorded diagnoses."""
    code_counts = _count_by_code(
        conditions, "condition_source_value", "snomed_code", "occurrence_count"
    )
    return code_counts.orderBy(F.desc("occurrence_count"), "snomed_code").limit(top_n)


def top_medications(drugs: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most prescribed drugs."""
    code_counts = _count_by_code(
        drugs, "drug_source_value", "rxnorm_code", "prescription_count"
    )
    return code_counts.orderBy(F.desc("prescription_count"), "rxnorm_code").limit(top_n)


def polypharmacy(drugs: DataFrame) -> DataFrame:
    """Count patients by the number of distinct drugs they were ever prescribed."""
    return (
        drugs.filter(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.count_distinct("drug_source_value").alias("medication_count"))
        .groupBy("medication_count")
        .agg(F.count("*").alias("patient_count"))
        .orderBy("medication_count")
    )


def approx_condition_prevalence(
    conditions: DataFrame, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct patients per diagnosis, for each onset year and for ``all`` years.

    Only theta sketches are shuffled, not patient ids. They are exact up to ``2 ** sketch_bits``
    patients and have a standard error of about 1.1% beyond that by default. Unlike a streaming HLL
    estimate, the estimate from their union is independent of row order.
    """
    year = F.coalesce(F.col("year").cast("string"), F.lit("unknown"))
    approx_patients = F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits))
    return (
        conditions.filter(
            "person_id IS NOT NULL AND condition_source_value IS NOT NULL"
        )
        .groupBy(
            F.col("condition_source_value").alias("snomed_code"),
            F.year("condition_start_date").alias("year"),
            merge_salt(),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.theta_sketch_agg("person_id", sketch_bits).alias("sketch"),
        )
        .withColumn("period", F.explode(F.array(year, F.lit("all"))))
        .groupBy("snomed_code", "period")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            approx_patients.alias("approx_patients"),
        )
    )


def _count_unique_patients() -> Column:
    return F.count_distinct("person_id").alias("unique_patients")


def _count_by_code(
    df: DataFrame, source_col: str, code_alias: str, count_alias: str
) -> DataFrame:
    by_code = df.groupBy(F.col(source_col).alias(code_alias))
    return by_code.agg(F.count("*").alias(count_alias), _count_unique_patients())
