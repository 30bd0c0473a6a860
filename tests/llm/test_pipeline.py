import pytest

import corpus_pipeline
from dockpulse.llm.token_files import read_token_files
from dockpulse.session import create_local_dataframe
from dockpulse.sources.tables import table_path
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("corpus-tables"))
    question = generate_text(3, 25, "de")
    rows = [
        (n, generate_text(n + 50, 900, lang), lang, f"source {n % 3}")
        for n, lang in enumerate(["en", "de"] * 15)
    ]
    rows += [
        (101, "1 2 3 ..."),
        (102, rows[0][1].upper()),
        (103, f"{generate_text(99, 80, 'de')} {question}", "de"),
    ]
    documents(spark, rows).write.parquet(table_path(tables_dir, "documents"))
    create_local_dataframe(
        spark, [(1, question)], "item_id long, text string"
    ).write.parquet(table_path(tables_dir, "benchmark"))
    return tables_dir


def test_each_stage_consumes_previous_stage_output(spark, tables, tmp_path):
    token_index = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    stage_dfs = (
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    ids_by_stage = [
        sorted(row.doc_id for row in stage_df.collect()) for stage_df in stage_dfs
    ]
    clean_ids = list(range(30))
    assert ids_by_stage[:3] == [[*clean_ids, 102, 103], [*clean_ids, 103], clean_ids]
    assert [
        sum(doc_id % 3 == source for doc_id in ids_by_stage[3]) for source in range(3)
    ] == [20, 9, 17]
    assert [
        row.doc_id for row in sorted(token_index, key=lambda row: row.start)
    ] == ids_by_stage[3]
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == len(token_index)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_edge_cases_and_empty_input(
    spark, tables, odd_docs, no_docs, name, stage
):
    expected_drop_counts = {
        "language_id": 4,
        "simhash_near_dedup": 6,
        "decontamination": 1,
        "token_output": 0,
    }
    result_df = stage(spark, odd_docs, tables)
    if stage is not corpus_pipeline.encode:
        assert result_df.dtypes == no_docs.dtypes
    rows = result_df.collect()
    if name in expected_drop_counts:
        assert len(rows) == len(make_edge_case_rows()) - expected_drop_counts[name]
    else:
        assert all(row.n_chars == len(row.text) > 0 for row in rows) and len(
            rows
        ) > len(make_edge_case_rows())
    assert stage(spark, no_docs, tables).collect() == []
