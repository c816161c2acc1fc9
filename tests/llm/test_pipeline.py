"""End-to-end tests for the corpus pipeline and the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import rows_of
from tests.llm.corpora import (
    SCHEMA,
    make_corpus_df,
    make_doc,
    make_edge_case_rows,
    load_sample_rows,
    count_by_columns,
)
from tests.llm.test_packing import expected_pieces, validate_and_group_sequences
from tests.llm.test_quality_rules import plain_signals
from tests.llm.test_simhash import reference_duplicate_groups
from wardlens.llm.__main__ import main


def sorted_doc_ids(rows):
    return sorted(row["doc_id"] for row in rows)


def test_each_stage_processes_previous_stage_output(
    spark, dataset, tmp_path, plain_ids
):
    packed_rows = rows_of(corpus_pipeline.run(spark, dataset, str(tmp_path)))
    documents = load_sample_rows(dataset)
    after_classifier, after_rules, after_dedup, _ = (
        pq.read_table(tmp_path / name).to_pylist() for name, _ in corpus_pipeline.STAGES
    )
    assert (
        len(documents)
        > len(after_classifier)
        > len(after_rules)
        > len(after_dedup)
        > len(documents) / 2
    )
    assert not count_by_columns(after_dedup, *documents[0]) - count_by_columns(
        documents, *documents[0]
    )

    labels = load_sample_rows(dataset, "labels")
    retained_ids = set(sorted_doc_ids(after_classifier))
    clean_ids = sorted_doc_ids(
        row for row in labels if row["quality"] and not row["toxic"]
    )
    assert len(retained_ids.intersection(clean_ids)) > 0.99 * len(clean_ids)
    assert not retained_ids.intersection(
        sorted_doc_ids(row for row in labels if not row["quality"])
    )
    assert sorted_doc_ids(after_rules) == sorted_doc_ids(
        row for row in after_classifier if not plain_signals(row)["base_failed"]
    )
    assert sorted_doc_ids(after_dedup) == sorted(
        {row["component_id"] for row in reference_duplicate_groups(after_rules)}
    )

    columns = ["doc_id", "piece", "length", "ids_crc32"]
    assert count_by_columns(packed_rows, *columns) == count_by_columns(
        [*expected_pieces(after_dedup, plain_ids, 4096)], *columns
    )
    assert (
        len(validate_and_group_sequences(packed_rows, 4096))
        < 1.01 * sum(row["length"] for row in packed_rows) / 4096 + 1
    )


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, small_dataset):
    labels = load_sample_rows(small_dataset, "labels")
    clean_ids = sorted_doc_ids(
        row for row in labels if row["quality"] and not row["toxic"]
    )
    texts = [
        row["text"]
        for row in load_sample_rows(small_dataset)
        if row["doc_id"] in clean_ids
    ]
    first_text, second_text = sorted(set(texts), key=len)[len(texts) // 2 :][:2]
    docs = make_corpus_df(
        spark,
        [
            *make_edge_case_rows(),
            make_doc(-900, first_text, None),
            make_doc(-900, first_text),
            make_doc(None, second_text),
        ],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs, small_dataset)
        assert filtered_df.dtypes == docs.dtypes, name
        docs = filtered_df
    piece_counts = count_by_columns(
        corpus_pipeline.STAGES[-1][1](spark, docs, small_dataset), "doc_id", "piece"
    )
    assert piece_counts[-900, 0] == 1 and piece_counts[None, 0] >= 1


def test_empty_dataset_returns_no_rows(spark, tmp_path):
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(labels_schema.empty_table(), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cli_writes_query_result(spark, small_dataset, tmp_path):
    main(["rule_verdicts", small_dataset, str(tmp_path / "out")])
    assert len(pq.read_table(tmp_path / "out")) == len(load_sample_rows(small_dataset))
