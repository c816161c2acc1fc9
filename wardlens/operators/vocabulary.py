"""Map source codes to standard OMOP concepts and report unmapped codes."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.concepts import UNMAPPED
from wardlens.plans.frames import union_by_name
from wardlens.plans.groups import RegularGroups, apply_per_group, sum_before
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint


class CodingSpec(NamedTuple):
    """A table's vocabulary and the names of its source code and concept ID columns."""

    vocabulary: str
    source: str
    concept: str


CODINGS = {
    "condition_occurrence": CodingSpec(
        "SNOMED", "condition_source_value", "condition_concept_id"
    ),
    "drug_exposure": CodingSpec("RxNorm", "drug_source_value", "drug_concept_id"),
    "measurement": CodingSpec(
        "LOINC", "measurement_source_value", "measurement_concept_id"
    ),
}
_CODE_KEY = ["_vocabulary", "_code"]


class ConceptMap:
    """A lookup from vocabulary and code to concept ID that never drops or duplicates records.

    Codes are matched as exact strings. A code with multiple concepts maps to the smallest ID, and
    an unmapped code maps to 0.
    """

    def __init__(self, concept_map: DataFrame) -> None:
        deduplicated_df = concept_map.groupBy("vocabulary", "code").agg(
            F.min("concept_id")
        )
        self._whole = Lookup(
            checkpoint(deduplicated_df.toDF(*_CODE_KEY, "_concept")), _CODE_KEY
        )

    def apply(
        self,
        records: DataFrame,
        vocabulary: Column | str,
        source_column: str,
        concept_column: str,
    ) -> DataFrame:
        """Add or overwrite ``concept_column`` by mapping the codes in ``source_column``."""
        keyed_df = records.withColumns(
            dict(zip(_CODE_KEY, [F.lit(vocabulary), F.col(source_column)]))
        )
        return (
            self._lookup_for(keyed_df)
            .join(keyed_df)
            .withColumn(concept_column, F.coalesce("_concept", F.lit(UNMAPPED)))
            .drop(*_CODE_KEY, "_concept")
        )

    def _lookup_for(self, keyed_df: DataFrame) -> Lookup:
        """Prune a lookup that is too large to broadcast to the codes in use, which usually fit."""
        if self._whole.small:
            return self._whole
        used_codes_df = self._whole.table.join(
            keyed_df.select(*_CODE_KEY).distinct(), _CODE_KEY
        )
        return Lookup(checkpoint(used_codes_df), _CODE_KEY)


def apply_concept_map(
    tables: Mapping[str, DataFrame], concepts: ConceptMap
) -> dict[str, DataFrame]:
    """Remap the concept IDs of the given ``CODINGS`` tables and deduplicate their rows."""
    return {
        name: concepts.apply(df, *CODINGS[name]).distinct()
        for name, df in tables.items()
    }


def union_coded_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given ``CODINGS`` tables, keeping each record's source code and concept ID."""
    return union_by_name(
        df.select(
            F.lit(name).alias("relation"),
            F.col(df.columns[0]).alias("record_id"),
            "person_id",
            F.col(CODINGS[name].source).alias("source_value"),
            F.col(CODINGS[name].concept).alias("concept_id"),
        )
        for name, df in tables.items()
    )


def unmapped_codes(tables: Mapping[str, DataFrame], concepts: ConceptMap) -> DataFrame:
    """Rank each vocabulary's unmapped codes by the number of records they affect.

    Mapped records only contribute to the vocabulary total, so only their IDs are shuffled.
    """

    def flag_unmapped_records(df: DataFrame, coding: CodingSpec) -> DataFrame:
        is_unmapped = F.col(coding.concept) == UNMAPPED
        return (
            concepts.apply(df, *coding)
            .select(
                F.col(df.columns[0]).alias("record_id"),
                is_unmapped.alias("lacking"),
                F.when(is_unmapped, F.col(coding.source)).alias("source_value"),
                F.when(is_unmapped, F.col("person_id")).alias("person_id"),
            )
            .distinct()
            .withColumn("vocabulary", F.lit(coding.vocabulary))
        )

    usage_df = checkpoint(
        union_by_name(
            flag_unmapped_records(df, CODINGS[name]) for name, df in tables.items()
        )
        .groupBy("vocabulary", "source_value", "lacking")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("person_id").alias("patient_count"),
        )
    )
    totals_df = usage_df.groupBy("vocabulary").agg(F.sum("record_count").alias("total"))
    unmapped_df = usage_df.filter("lacking").drop("lacking")

    def rank_codes(vocabulary_groups: RegularGroups) -> DataFrame:
        order = [F.desc("record_count"), "source_value"]
        ranked_df = vocabulary_groups.running(
            vocabulary_groups.rows_of(unmapped_df), order, ahead=sum_before(F.lit(1))
        )
        return vocabulary_groups.attach(ranked_df, totals_df)

    return apply_per_group(unmapped_df, ["vocabulary"], rank_codes).select(
        *unmapped_df.columns,
        (F.col("record_count") / F.col("total")).alias("record_share"),
        (F.col("ahead") + 1).alias("code_rank"),
    )
