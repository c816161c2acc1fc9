"""Map diagnoses to the readmission program's categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.labels import map_values
from wardlens.functions.times import utc_midnight
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint
from wardlens.program import HRRP, Program


def categorize_conditions(conditions: DataFrame, program: Program = HRRP) -> DataFrame:
    """Return one row per diagnosis whose SNOMED code belongs to a program category.

    The codes are applied as a literal filter so the predicate is pushed down to the file scan.
    """
    category_by_code = {
        code: category.name
        for category in program.categories
        for code in category.snomed_codes
    }
    return (
        conditions.filter(F.col("condition_source_value").isin(*category_by_code))
        .select(
            "condition_occurrence_id",
            "person_id",
            map_values("condition_source_value", category_by_code).alias(
                "hrrp_category"
            ),
            utc_midnight("condition_start_date").alias("condition_onset"),
        )
        .distinct()
    )


def condition_categories_icd10(
    conditions: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return one row per diagnosis and category mapped via ICD-10, with the linking ICD-10 codes.

    The SNOMED-to-ICD-10 and ICD-10-to-HRRP mappings are combined first, so diagnoses are joined
    once and multiple paths to the same category don't produce duplicate rows.
    """

    def get_mapping(source: str, target: str) -> DataFrame:
        matches_vocabularies = (F.col("source_vocabulary") == source) & (
            F.col("target_vocabulary") == target
        )
        mapping = crosswalk.filter(
            matches_vocabularies & F.col("target_code").isNotNull()
        )
        return mapping.select("source_code", "target_code").distinct()

    snomed_to_category = (
        get_mapping("SNOMED", "ICD10")
        .toDF("condition_source_value", "icd10_code")
        .join(
            get_mapping("ICD10", "HRRP").toDF("icd10_code", "hrrp_category"),
            "icd10_code",
        )
        .groupBy("condition_source_value", "hrrp_category")
        .agg(F.sort_array(F.collect_set("icd10_code")).alias("icd10_codes"))
    )
    return (
        Lookup(checkpoint(snomed_to_category), ["condition_source_value"])
        .join(conditions, "inner")
        .select(
            "condition_occurrence_id",
            "hrrp_category",
            "person_id",
            utc_midnight("condition_start_date").alias("condition_onset"),
            "icd10_codes",
        )
        .distinct()
    )
