"""Detect licence texts and notices by their Dice coefficient against known templates.

A licence may be a whole file, one paragraph, a single sentence, or a run of consecutive lines and
sentences within other text, so every document is compared at those four scopes. Each passage is
normalised (lower case, no punctuation, one spelling of "license") and represented as a set of word
bigrams. With ``a`` bigrams in the passage, ``b`` in the template and ``shared`` in both, the
coefficient is ``2 * shared / (a + b)``.

It can reach a threshold ``t`` only if ``a`` lies between ``b * t / (2 - t)`` and
``b * (2 - t) / t``. Each template is therefore exploded over that range, and the bigram count is
used as the join key. Only built-in Spark SQL functions are used, and only matches are shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.columns import bind, documents
from wardlens.llm.license_templates import TERMS, Template, standard_templates

SCOPES = ("text", "paragraph", "sentence", "run")

_PARAGRAPH_BREAK = r"\n[ \t\r]*\n"
_SENTENCE_BREAK = r"\n|[.!?] (?![0-9])"
# Keeps rounding errors from ruling out a passage that is exactly at the threshold.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return one row per ``doc_id`` with the licences detected by ``match_passages``.

    ``license_id`` and ``dice`` come from the best match; ties are broken by stricter terms, then
    by smaller identifier. ``licenses`` lists all detected licences and ``terms`` holds the
    strictest terms among them. Documents with no match, including those with null or empty text,
    get nulls and an empty list. Rows that share an id (including null) count as one document, so
    duplicates have no effect. Texts are not truncated, and empty input returns no rows.
    """
    matches = match_passages(docs, templates, threshold)
    combined = matches.unionByName(
        documents(docs).select("doc_id"), allowMissingColumns=True
    )
    sort_key = F.when(F.col("dice").isNotNull(), F.struct(*_match_sort_keys()))
    # The size of the collected set is bounded by the number of templates.
    return combined.groupBy("doc_id").agg(
        F.min_by("license_id", sort_key).alias("license_id"),
        F.max("dice").alias("dice"),
        F.sort_array(F.collect_set("license_id")).alias("licenses"),
        F.max_by("terms", F.struct(_strictness_rank(), "terms")).alias("terms"),
    )


def match_passages(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return every passage that reaches the threshold, with its best-matching template.

    The output columns are ``doc_id``, ``scope``, ``position`` (zero-based within the scope),
    ``passage``, ``license_id``, ``terms`` and ``dice``. Paragraphs end at blank lines, and
    sentences also end at line breaks. A run concatenates consecutive sentences that each have at
    least ``threshold / (2 - threshold)`` of their bigrams in the templates, and takes the position
    of its first sentence. A sentence that scores lower than its run is dropped as a fragment.
    Null and empty texts match nothing, and matches from duplicate rows are deduplicated. The
    templates default to ``standard_templates()`` and are broadcast.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_ratio = threshold / (2 - threshold) - _EPSILON
    templates = standard_templates() if templates is None else templates
    templates_df = _build_templates_df(docs.sparkSession, templates)
    template_size = F.size("wording")
    sizes = F.explode(
        F.sequence(
            F.ceil(template_size * min_ratio), F.floor(template_size / min_ratio)
        )
    )
    allowed_sizes = templates_df.select("template", sizes.alias("size"))

    template_bigrams = [
        row[0] for row in templates_df.select(F.explode("wording")).distinct().collect()
    ]
    candidates = (
        _find_candidates(_split_passages(documents(docs)), template_bigrams, min_ratio)
        .join(F.broadcast(allowed_sizes), "size")
        .join(F.broadcast(templates_df), "template")
    )
    dice = (
        2
        * F.size(F.array_intersect("bigrams", "wording"))
        / (F.col("size") + template_size)
    )
    passage_cols = ["doc_id", "scope", "position", "passage"]
    rank_window = Window.partitionBy(*passage_cols).orderBy(*_match_sort_keys(), "run")
    best_matches = (
        candidates.filter((F.size("name") == 0) | F.arrays_overlap("bigrams", "name"))
        .select(*passage_cols, "license_id", "terms", dice.alias("dice"), "run")
        .filter(F.col("dice") >= threshold)
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
    )
    # A passage that is not part of a run gets its own window partition.
    run_window = Window.partitionBy(
        "doc_id", F.coalesce("run", F.xxhash64(*passage_cols))
    )
    run_dice = F.max(F.when(F.col("scope") == "run", F.col("dice")).otherwise(0)).over(
        run_window
    )
    without_fragments = best_matches.withColumn("of_run", run_dice).filter(
        "dice >= of_run"
    )
    return without_fragments.drop("place", "run", "of_run")


def _hash_bigrams(text: Column | str) -> Column:
    """Normalise the text and return its distinct word bigrams as 64-bit hashes."""
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))

    def hash_pairs(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(next_words, lambda word, i: F.xxhash64(words[i], word))

    return F.array_distinct(
        bind(F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0), hash_pairs)
    )


def _build_templates_df(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return indexed templates with ``wording`` and ``name`` bigrams, dropping empty wordings."""
    parsed = F.from_json(
        F.lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<license_id: string, terms: string, text: string, name: string>>",
    )
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(parsed).alias("template", "of")
    )
    bigram_cols = [
        _hash_bigrams("of.text").alias("wording"),
        _hash_bigrams("of.name").alias("name"),
    ]
    return indexed.select("template", "of.license_id", "of.terms", *bigram_cols).filter(
        F.size("wording") > 0
    )


def _split_passages(docs: DataFrame) -> DataFrame:
    """Return ``passages`` per document and scope; null if the scope's delimiter never occurs."""

    def split_on(pattern: str) -> Column:
        return bind(
            F.split("text", pattern), lambda parts: F.when(F.size(parts) > 1, parts)
        )

    def to_passage(text: Column, position: Column) -> Column:
        return _passage_struct(F.lit(list(SCOPES))[F.col("level")], position, text)

    by_scope = F.array(
        F.array("text"), split_on(_PARAGRAPH_BREAK), split_on(_SENTENCE_BREAK)
    )
    scopes_df = docs.select("doc_id", F.posexplode(by_scope).alias("level", "parts"))
    return scopes_df.select(
        "doc_id", "level", F.transform("parts", to_passage).alias("passages")
    )


def _passage_struct(scope: Column, position: Column, text: Column) -> Column:
    fields = {
        "scope": scope,
        "position": position,
        "passage": text,
        "bigrams": _hash_bigrams(text),
    }
    fields["run"] = F.lit(None).cast("bigint")
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_candidates(
    scopes_df: DataFrame, template_bigrams: list[int], min_ratio: float
) -> DataFrame:
    """Return a row per passage with enough bigrams in the union of all templates, and per run."""
    in_list_sql = ", ".join(f"{bigram}L" for bigram in template_bigrams) or "NULL"
    overlap_sql = f"size(filter(part.bigrams, bigram -> bigram IN ({in_list_sql})))"
    prefiltered = F.expr(
        f"filter(passages, part -> {overlap_sql} >= {min_ratio}D * size(part.bigrams))"
    )

    def add_runs(candidates: Column) -> Column:
        is_sentence_scope = F.col("level") == SCOPES.index("sentence")
        return F.when(is_sentence_scope, _with_sentence_runs(candidates)).otherwise(
            candidates
        )

    # The generator ensures the bigrams are computed once rather than again for each filter.
    passages = scopes_df.select("doc_id", F.inline(bind(prefiltered, add_runs)))
    return passages.withColumn("size", F.size("bigrams").cast("bigint"))


def _with_sentence_runs(sentences: Column) -> Column:
    """Add a run passage for each group of consecutive sentences in which two or more have bigrams.

    A run and its sentences share the same hash in the ``run`` field.
    """

    def get_group_end(sentence: Column, i: Column) -> Column:
        next_position = F.get(sentences, i + 1)["position"]
        return F.when(~next_position.eqNullSafe(sentence["position"] + 1), i + 1)

    def split_groups(ends: Column) -> Column:
        def slice_group(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.slice(sentences, start + 1, end - start)

        return F.transform(ends, slice_group)

    def append_run(group: Column) -> Column:
        position = group[0]["position"]
        text = F.array_join(group["passage"], "\n")
        passages = F.array_append(group, _passage_struct(F.lit("run"), position, text))

        def set_run_id(run_id: Column) -> Column:
            return F.transform(
                passages, lambda passage: passage.withField("run", run_id)
            )

        non_empty = F.filter(group["bigrams"], lambda bigrams: F.size(bigrams) > 0)
        return F.when(
            F.size(non_empty) > 1, bind(F.xxhash64(position, text), set_run_id)
        ).otherwise(group)

    ends = F.filter(F.transform(sentences, get_group_end), lambda end: end.isNotNull())
    return F.flatten(F.transform(bind(ends, split_groups), append_run))


def _strictness_rank() -> Column:
    """Return the position of ``terms`` in ``TERMS``; custom terms rank lowest."""
    return F.array_position(F.lit(list(TERMS)), F.col("terms"))


def _match_sort_keys() -> list[Column]:
    return [-F.col("dice"), -_strictness_rank(), F.col("license_id")]
