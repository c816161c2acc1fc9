"""Jobs that register, update, audit and summarize a dataset's existing OMOP tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import fhir, omop, patients, quality, research, vocabulary
from wardlens.operators.vocabulary import CODINGS, ConceptMap
from wardlens.plans.frames import union_by_name
from wardlens.plans.scratch import checkpoint, scratch_scope
from wardlens.sources.catalog import register_table, register_views
from wardlens.sources.datasets import has_table, read_messages, read_tables
from wardlens.sources.store import Store, publish_table

WAREHOUSE_TABLES = ("person", "death", *quality.AUDITED_DATES)


def open_omop(
    spark: SparkSession, dataset: str, tables: Sequence[str] | None = None
) -> DataFrame:
    """Register OMOP tables as ``omop_<table>`` SQL views, and return a summary of each.

    If ``tables`` is omitted, every OMOP table in the dataset is registered.
    """
    if tables is None:
        standard_tables = (name.removeprefix("omop_") for name in omop.RELATIONS)
        tables = [
            table for table in standard_tables if has_table(spark, dataset, table)
        ]
    if not tables:
        raise LookupError(f"{dataset} has no OMOP tables")
    view_names = [f"omop_{table}" for table in tables]
    relations = dict(zip(view_names, read_tables(spark, dataset, *tables)))
    register_views(relations)
    return quality.inventory(relations)


@scratch_scope()
def upsert_patients(spark: SparkSession, dataset: str, target: str) -> DataFrame:
    """Upsert new and updated Patient resources into the person and death tables.

    The source dataset is not modified: the first run seeds ``target`` from its tables, and later
    runs merge into ``target``. Returns every person with the merge action applied to them.
    """
    store = Store(spark, target)
    person, death = read_tables(
        spark, target if "person" in store else dataset, "person", "death"
    )
    messages = read_messages(spark, dataset)
    resources = checkpoint(fhir.parse_current_resources(messages, "Patient"))
    merged_person, merged_death = patients.merge_patients(resources, person, death)
    written = store.replace_all(
        {
            "person": merged_person.select(*person.columns),
            "death": merged_death,
            "person_changes": merged_person.filter("action != 'kept'").select(
                "person_id", "action"
            ),
        }
    )
    quality.require_unique_keys({name: written[name] for name in ("person", "death")})
    store.commit()
    return (
        written["person"]
        .join(written["person_changes"], "person_id", "left")
        .join(written["death"], "person_id", "left")
        .select(
            "person_source_value",
            "person_id",
            F.coalesce("action", F.lit("kept")).alias("action"),
            "gender_concept_id",
            "gender_source_value",
            "year_of_birth",
            "month_of_birth",
            "day_of_birth",
            "death_date",
        )
    )


@scratch_scope()
def audit_integrity(spark: SparkSession, dataset: str, target: str) -> DataFrame:
    """Publish and return the records that violate key, person reference or date order checks."""
    person, death, *audited_dfs = read_tables(spark, dataset, *WAREHOUSE_TABLES)
    findings = quality.integrity_findings(
        dict(zip(quality.AUDITED_DATES, audited_dfs)), person, death
    )
    return publish_table(target, "integrity_findings", findings)


@scratch_scope()
def map_concepts(spark: SparkSession, dataset: str, target: str) -> DataFrame:
    """Map diagnoses, prescriptions and lab values to standard concepts, and write the results.

    Returns the code and concept of every written record.
    """
    concept_map, *coded_dfs = read_tables(spark, dataset, "concept_map", *CODINGS)
    store = Store(spark, target)
    mapped = vocabulary.apply_concept_map(
        dict(zip(CODINGS, coded_dfs)), ConceptMap(concept_map)
    )
    written = store.replace_all(mapped)
    store.commit()
    return vocabulary.union_coded_records(written)


@scratch_scope()
def publish_eras(
    spark: SparkSession,
    dataset: str,
    target: str,
    gap_days: int = 30,
    database: str | None = None,
) -> DataFrame:
    """Publish ``condition_era`` and ``drug_era``: continuous periods per patient and concept.

    Both are registered as session views, and as tables in ``database`` if given. Returns their
    union.
    """
    sources = research.ERA_SOURCES
    concept_map, *coded_dfs = read_tables(
        spark, dataset, "concept_map", *sources.values()
    )
    store = Store(spark, target)
    concepts = ConceptMap(concept_map)
    written = store.replace_all(
        {
            name: research.eras(df, sources[name], concepts, gap_days)
            for name, df in zip(sources, coded_dfs)
        }
    )
    store.commit()
    register_views(written)
    if database:
        for name, source in sources.items():
            register_table(
                store, name, database, f"Spans of {source}, gaps up to {gap_days} days"
            )
    return union_by_name(
        df.select(F.lit(name).alias("relation"), "*") for name, df in written.items()
    )


@scratch_scope()
def characterize(spark: SparkSession, dataset: str, target: str) -> DataFrame:
    """Publish and return every concept's yearly prevalence by gender and age."""
    person, visits, concept_map, *coded_dfs = read_tables(
        spark, dataset, "person", "visit_occurrence", "concept_map", *CODINGS
    )
    tables = dict(zip(CODINGS, coded_dfs))
    concepts = ConceptMap(concept_map)
    prevalence = research.yearly_prevalence(person, visits, tables, concepts)
    return publish_table(target, "concept_prevalence", prevalence)
