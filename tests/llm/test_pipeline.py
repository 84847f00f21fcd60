import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, make_df_with_extra_columns, generate_prose
from tests.support import list_files, values
from tickloom.llm import fingerprints, queries

REPORT_QUERIES = [
    queries.secret_scan,
    queries.quality_rules,
    queries.substring_dedup,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.language_id,
    queries.line_dedup,
    queries.best_fit_packing,
    queries.bpe_round_trip,
    corpus_pipeline.run,
]
EDGE_CASE_IDS = [
    None,
    None,
    None,
    -5,
    101,
    102,
    103,
    104,
    105,
    106,
    106,
    107,
    107,
    108,
    109,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    make_df_with_extra_columns(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    footer = "\nAll rights are reserved by the author."
    # The password and the low-quality text are synthetic test data.
    rows = [
        (1, generate_prose(1, 80) + footer),
        (2, generate_prose(2, 80) + footer),
        (3, generate_prose(2, 80, per_line=7)),
        (4, generate_prose(4, 80) + " password=madeup123"),
        (5, generate_prose(5, 80).replace(" ", " ### ")),
    ]
    documents_df = make_df_with_extra_columns(spark, [*rows, *EDGE_CASE_ROWS])
    pq.write_table(documents_df.toArrow(), tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    for stage_df in stage_dfs[:-1]:
        corpora.assert_extra_columns_unchanged(stage_df, documents_df)
    ids_by_stage = [
        values(stage_df.filter("doc_id BETWEEN 1 AND 5"), "doc_id")
        for stage_df in stage_dfs
    ]
    assert ids_by_stage == [[1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 4], [1, 2, 4], [1, 2, 4]]
    final_rows = values(stage_dfs[-2], "doc_id", "text")
    assert [doc_id for doc_id, _ in final_rows] == [
        None,
        None,
        -5,
        1,
        2,
        4,
        106,
        107,
        107,
        108,
    ]
    assert final_rows[3:6] == [
        rows[0],
        (2, generate_prose(2, 80)),
        (4, generate_prose(4, 80) + " password=[REDACTED]"),
    ]
    token_count = sum(len(tokenizer.encode(text).ids) + 1 for _, text in final_rows)
    assert sum(values(packed_df, "length")) == token_count


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.filter_quality, [None, None, -5, 106, 106, 107, 107, 108]),
        (corpus_pipeline.dedup_lines, EDGE_CASE_IDS),
        (
            corpus_pipeline.dedup_documents,
            [None, -5, 101, 104, 105, 106, 107, 107, 108, 109],
        ),
        (corpus_pipeline.redact_secrets, EDGE_CASE_IDS),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input_in_isolation(
    spark, empty_dir, stage, staying
):
    documents_df = make_df_with_extra_columns(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, documents_df, empty_dir).cache()
    assert values(result_df, "doc_id") == staying
    corpora.assert_extra_columns_unchanged(result_df, documents_df)
    empty_df = stage(spark, queries.read_table(spark, empty_dir), empty_dir)
    assert empty_df.dtypes == documents_df.dtypes and empty_df.isEmpty()


def test_packing_stage_preserves_all_tokens_of_edge_case_rows(
    spark, empty_dir, tokenizer
):
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_df_with_extra_columns(spark, EDGE_CASE_ROWS), empty_dir
    )
    assert values(packed_df.filter("piece = 0"), "doc_id") == EDGE_CASE_IDS
    token_count = sum(
        len(tokenizer.encode(text or "").ids) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert sum(values(packed_df, "length")) == token_count


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages, output_dir = [], tmp_path / "out"

    def make_doubling_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.selectExpr("2 * doc_id AS doc_id")

        return name, stage

    def run_stages(*names, resume=True):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_doubling_stage, names))
        )
        return values(
            corpus_pipeline.run(spark, str(tmp_path), str(output_dir), resume), "doc_id"
        )

    corpora.make_documents_df(spark, [(1, "text")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run_stages("first") == [2]
    # Simulate the corrupt partial file left by a run interrupted during the second stage.
    (output_dir / "second").mkdir()
    (output_dir / "second/part-0.parquet").write_text("cut short")
    files_before_resume = list_files(output_dir)

    assert (
        run_stages("first", "second", "third")
        == run_stages("first", "second", "third")
        == [8]
    )
    assert started_stages == ["first", "second", "third"]
    assert set(files_before_resume) < set(list_files(output_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        run_stages("first", resume=False)


@pytest.mark.parametrize("report", REPORT_QUERIES, ids=lambda report: report.__name__)
def test_empty_corpus_returns_empty_result(spark, empty_dir, report):
    result_df = report(spark, empty_dir)
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []


def test_empty_corpus_has_no_fingerprints(spark, empty_dir):
    sketches_df = fingerprints.fingerprint_documents(
        queries.read_table(spark, empty_dir)
    )
    assert (
        sketches_df.collect()
        == fingerprints.merge_sketches(sketches_df, ["doc_id"]).collect()
        == []
    )
