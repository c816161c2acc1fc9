"""Co-occurrence analysis of diagnoses with other diagnoses and with drugs.

A patient has a code if it appears in any of their records, regardless of date. All patients are
included, however many codes they have.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.plans.cooccurrence import count_cooccurrences
from wardlens.plans.groups import apply_per_group
from wardlens.plans.itemsets import find_frequent_itemsets
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint

# Number of most frequent codes used in the first pass of ``comorbidity_pairs``.
NUM_TOP_CODES = 64


def comorbidity_pairs(
    conditions: DataFrame, patient_threshold: int = 10, count: int = 20
) -> DataFrame:
    """Return the top ``count`` diagnosis pairs shared by more than ``patient_threshold`` patients.

    A pair's support can't exceed that of either code. The top pairs among the most frequent codes
    therefore give a lower bound, and codes with less support can be pruned. A second pass runs only
    if additional codes meet that bound. The result is exact.
    """
    patient_codes = checkpoint(
        _select_patient_codes(conditions, "condition_source_value").distinct()
    )
    support = checkpoint(
        patient_codes.groupBy("code").agg(F.count("*").alias("patients"))
    )

    def find_top_pairs(candidates: DataFrame) -> DataFrame:
        occurrences = candidates.withColumns(
            {"is_row": F.lit(True), "is_column": F.lit(True)}
        )
        return (
            count_cooccurrences(occurrences, "person_id", ascending=True)
            .toDF("condition_a", "condition_b", "co_occurrence_count")
            .filter(F.col("co_occurrence_count") > patient_threshold)
            .orderBy(F.desc("co_occurrence_count"), "condition_a", "condition_b")
            .limit(count)
        )

    top_codes = support.orderBy(F.desc("patients"), "code").limit(NUM_TOP_CODES)
    first_pass_pairs = checkpoint(
        find_top_pairs(patient_codes.join(F.broadcast(top_codes), "code", "semi"))
    )
    num_pairs, min_pair_count = first_pass_pairs.agg(
        F.count("*"), F.min("co_occurrence_count")
    ).first()
    candidate_codes = support.filter(
        F.col("patients")
        >= (min_pair_count if num_pairs == count else patient_threshold + 1)
    )
    if candidate_codes.count() <= NUM_TOP_CODES:
        return first_pass_pairs
    return find_top_pairs(Lookup(candidate_codes, ["code"]).join(patient_codes, "semi"))


def comorbidity_sets(
    conditions: DataFrame, patient_threshold: int = 10, min_support: float = 0.01
) -> DataFrame:
    """Return all frequent itemsets of two or more diagnoses.

    An itemset must occur in more than ``patient_threshold`` patients and in at least the fraction
    ``min_support`` of patients with any diagnosis. Infrequent codes are pruned first, which bounds
    the basket size by the mean number of codes per patient divided by ``min_support``.
    """
    patient_codes = checkpoint(
        _select_patient_codes(conditions, "condition_source_value").distinct()
    )
    population = patient_codes.select("person_id").distinct().count()
    min_count = max(
        patient_threshold + 1, ceil(population * Fraction(str(min_support)))
    )
    frequent_codes = (
        patient_codes.groupBy("code").count().filter(F.col("count") >= min_count)
    )
    item_ids = checkpoint(
        frequent_codes.select("code", F.monotonically_increasing_id().alias("item"))
    )
    baskets = (
        Lookup(item_ids, ["code"])
        .join(patient_codes, "inner")
        .groupBy("person_id")
        .agg(F.collect_list("item").alias("items"))
    )
    has_multiple_items = F.size("items") > 1
    itemsets = find_frequent_itemsets(
        baskets.filter(has_multiple_items), min_count
    ).filter(has_multiple_items)
    return (
        itemsets.withColumn("item", F.explode("items"))
        .join(item_ids, "item")
        .groupBy("items", "freq")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .select(
            "codes",
            F.size("items").cast("bigint").alias("set_size"),
            F.col("freq").alias("patient_count"),
            F.try_divide("freq", F.lit(population)).alias("support"),
        )
    )


def drug_condition_lift(
    drugs: DataFrame, conditions: DataFrame, person: DataFrame
) -> DataFrame:
    """Compute patient counts and lift for each co-occurring drug and diagnosis.

    Only patients in ``person`` are counted. Lift is the ratio of observed co-occurrence to that
    expected under independence, across all persons.
    """
    drug_codes = _select_patient_codes(drugs, "drug_source_value").withColumn(
        "is_row", F.lit(True)
    )
    condition_codes = _select_patient_codes(
        conditions, "condition_source_value"
    ).withColumn("is_row", F.lit(False))
    records = drug_codes.unionByName(condition_codes)
    person_ids = person.select("person_id")
    occurrences = checkpoint(
        apply_per_group(
            records,
            ["person_id"],
            lambda groups: groups.attach(
                groups.rows_of(records).distinct(), person_ids, "inner"
            ),
        )
    ).withColumn("is_column", ~F.col("is_row"))

    def count_patients_per_code(
        flag_col: str, code_col: str, count_col: str
    ) -> DataFrame:
        return (
            occurrences.filter(flag_col)
            .groupBy("code")
            .count()
            .toDF(code_col, count_col)
        )

    pair_count = F.col("patients_both").cast("double")
    drug_count = F.col("patients_drug").cast("double")
    population = person.agg(F.count("*")).scalar()
    return (
        count_cooccurrences(occurrences, "person_id")
        .toDF("rxnorm_code", "snomed_code", "patients_both")
        .join(
            count_patients_per_code("is_row", "rxnorm_code", "patients_drug"),
            "rxnorm_code",
        )
        .join(
            count_patients_per_code("is_column", "snomed_code", "patients_condition"),
            "snomed_code",
        )
        .select(
            "rxnorm_code",
            "snomed_code",
            "patients_both",
            "patients_drug",
            "patients_condition",
            (
                pair_count * population / (drug_count * F.col("patients_condition"))
            ).alias("lift"),
        )
    )


def _select_patient_codes(records: DataFrame, code_col: str) -> DataFrame:
    valid_records = records.filter(
        F.col("person_id").isNotNull() & F.col(code_col).isNotNull()
    )
    return valid_records.select("person_id", F.col(code_col).alias("code"))
