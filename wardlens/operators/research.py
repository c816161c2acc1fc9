"""Derived tables for OMOP research tools: eras and stratified prevalence."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.concepts import UNMAPPED
from wardlens.operators.vocabulary import CODINGS, ConceptMap
from wardlens.plans.frames import union_by_name
from wardlens.plans.groups import RegularGroups, apply_per_group
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint

# The start date column and optional end date column of each coded table.
RECORD_DATE_COLUMNS = {
    "condition_occurrence": ("condition_start_date", "condition_end_date"),
    "drug_exposure": ("drug_exposure_start_date", "drug_exposure_end_date"),
    "measurement": ("measurement_date", None),
}
ERA_SOURCES = {"condition_era": "condition_occurrence", "drug_era": "drug_exposure"}


def eras(
    records: DataFrame, table: str, concepts: ConceptMap, gap_days: int = 30
) -> DataFrame:
    """Merge condition or drug records into continuous eras per patient and mapped concept.

    A record starts a new era if it begins more than ``gap_days`` after all earlier records end.
    An end date that is null or before the start defaults to the day after the start. Records are
    pre-aggregated by day, so each window partition has at most one row per calendar day.
    """
    start, end = map(F.col, RECORD_DATE_COLUMNS[table])
    era_keys = ["person_id", "concept_id"]
    daily_df = (
        concepts.apply(records, *CODINGS[table][:2], "concept_id")
        .filter(F.col("person_id").isNotNull() & start.isNotNull())
        .filter(F.col("concept_id") != UNMAPPED)
        .groupBy(*era_keys, start.alias("start"))
        .agg(
            F.max(F.when(end >= start, end).otherwise(F.date_add(start, 1))).alias(
                "end"
            ),
            F.count_distinct(f"{table}_id").alias("records"),
        )
    )
    era_window = Window.partitionBy(*era_keys).orderBy("start")
    max_previous_end = F.max("end").over(
        era_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_df.withColumn("opens", F.datediff("start", max_previous_end) > gap_days)
        .withColumn("era", F.count_if("opens").over(era_window))
        .groupBy(*era_keys, "era")
        .agg(
            F.min("start").alias("era_start_date"),
            F.max("end").alias("era_end_date"),
            F.sum("records").alias("record_count"),
        )
        .drop("era")
    )


def observed_persons(person: DataFrame, visits: DataFrame) -> DataFrame:
    """Return persons with an observation period, from ``first_day`` to ``last_day`` of visits."""
    periods_df = visits.groupBy("person_id").agg(
        F.min("visit_start_date").alias("first_day"),
        F.max("visit_end_date").alias("last_day"),
    )
    demographics_df = person.select("person_id", "gender_concept_id", "year_of_birth")
    return demographics_df.join(periods_df.filter("first_day <= last_day"), "person_id")


def yearly_prevalence(
    person: DataFrame,
    visits: DataFrame,
    coded_tables: Mapping[str, DataFrame],
    concepts: ConceptMap,
) -> DataFrame:
    """Compute each concept's prevalence among observed persons by year, gender and age decade.

    Only records within the patient's observation period count. Unknown gender or age forms its own
    stratum, and unmapped codes are grouped under concept 0. A single shuffle by patient covers the
    join to observation periods, deduplication and the per-patient record counts.
    """
    observed_df = checkpoint(observed_persons(person, visits))
    years = F.explode(F.sequence(F.year("first_day"), F.year("last_day")))
    populations_df = (
        observed_df.withColumn("year", years)
        .groupBy(_stratum(F.col("year")))
        .agg(F.count("*").alias("observed_persons"))
    )
    records_df = union_by_name(
        concepts.apply(df, *CODINGS[table][:2], "concept_id").select(
            F.lit(table).alias("relation"),
            F.col(f"{table}_id").alias("record_id"),
            "person_id",
            "concept_id",
            F.col(RECORD_DATE_COLUMNS[table][0]).alias("day"),
        )
        for table, df in coded_tables.items()
    ).dropna(subset="person_id")
    group_keys = ["relation", "concept_id", "stratum"]

    def count_records(patient_groups: RegularGroups) -> DataFrame:
        def deduplicate_observed_records(df: DataFrame) -> DataFrame:
            return (
                patient_groups.attach(df, observed_df, "inner")
                .filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
                .withColumn("stratum", _stratum(F.year("day")))
                .select(*group_keys, "person_id", "record_id")
                .distinct()
            )

        return (
            patient_groups.per_record(
                records_df, "record_id", deduplicate_observed_records
            )
            .groupBy(*group_keys, "person_id")
            .agg(F.count("record_id").alias("records"))
        )

    person_ids_df = union_by_name(
        df.select("person_id") for df in coded_tables.values()
    ).dropna()
    counts_df = (
        apply_per_group(person_ids_df, ["person_id"], count_records)
        .groupBy(*group_keys)
        .agg(F.sum("records").alias("record_count"), F.count("*").alias("person_count"))
    )
    return (
        Lookup(checkpoint(populations_df), ["stratum"])
        .join(counts_df, "inner")
        .select(
            *group_keys[:2],
            "stratum.*",
            "record_count",
            "person_count",
            "observed_persons",
        )
        .withColumn("prevalence", F.col("person_count") / F.col("observed_persons"))
    )


def _stratum(year: Column) -> Column:
    year = year.cast("bigint")
    decade = F.floor(F.try_subtract(year, "year_of_birth") / 10).alias("age_decade")
    return F.struct(year.alias("calendar_year"), "gender_concept_id", decade).alias(
        "stratum"
    )
