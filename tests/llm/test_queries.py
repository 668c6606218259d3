"""Compare the corpus queries with their reference SQL and test each pipeline stage."""

from collections import Counter

import pytest

import corpus_pipeline
from barloom.llm import queries, queries_sql
from barloom.scratch import materialize
from barloom.sources.tables import load_table
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd corpus")
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(1, 20_000)]
    rows = [
        (n - 5, text, [None, "", "é", "Z", "a"][n % 5]) for n, text in enumerate(texts)
    ]
    make_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_dataframe(
        spark, [(0, None), (2, 0), (99, 1)], "doc_id long, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.source_mix, queries_sql.SOURCE_TARGETS),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
    ],
    ids=["source_mix", "language_model_scores"],
)
def test_query_matches_reference_sql(spark, data_root, odd_corpus, tables, query, sql):
    data_dir = odd_corpus if tables == "odd" else f"{data_root}/sf0.01"
    expected = run_sql(sql, data_dir)
    assert_same_rows(query(spark, data_dir).select(*expected.column_names), expected)


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    stage_dfs = [load_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    input_ids, clean_ids, deduped_ids, mixed_ids, encoded_ids = (
        Counter(row[0] for row in to_sorted_tuples(df, "doc_id")) for df in stage_dfs
    )
    labels = dict(
        to_sorted_tuples(load_table(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    rejected_by_label = Counter(
        labels[doc_id] for doc_id in input_ids - clean_ids if doc_id in labels
    )
    assert rejected_by_label[0] <= 1 and rejected_by_label[1] > 0.6 * sum(
        labels.values()
    )
    assert deduped_ids < clean_ids and stage_dfs[2].select(
        "text"
    ).distinct().count() == len(deduped_ids)
    assert (
        set(mixed_ids) <= set(deduped_ids)
        and set(mixed_ids.values()) == {1, 2}
        and encoded_ids == mixed_ids
    )
    digests_df = stage_dfs[3].selectExpr("doc_id", "sha2(text, 256) AS decoded_sha256")
    assert to_sorted_tuples(stage_dfs[4], *digests_df.columns) == to_sorted_tuples(
        digests_df
    )


def test_pipeline_handles_edge_case_documents(spark, odd_corpus):
    assert {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            corpus_pipeline.run(spark, odd_corpus), "doc_id"
        )
    } == {-5, *range(-2, 5), 15}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_extra_columns_and_empty_input(
    spark, odd_corpus, name, stage
):
    rows = [(None, None, None), (None, "a", None), (1, "b c", "s"), (1, "b c", "s")]
    docs = add_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "toxic",
        "size",
        "n_tokens",
        "decoded",
    )
    assert {
        doc_id
        for (doc_id,) in to_sorted_tuples(stage(spark, docs, odd_corpus), "doc_id")
    } == {None, 1}
    assert stage(spark, documents(spark, []), odd_corpus).isEmpty()
