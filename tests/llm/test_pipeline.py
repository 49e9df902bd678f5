"""Test that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import random

import pytest

import corpus_pipeline
from quayside import cli
from quayside.llm import jobs
from quayside.llm.__main__ import JOBS
from quayside.llm.piece_lattice import PieceModel
from quayside.llm.piece_sampling import decode_pieces
from quayside.llm.tokenizer import tokenizer_path
from quayside.operators.columns import create_local_dataframe
from quayside.sources.files import names_matching
from quayside.workspace import application_folder, stage
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    random_sentences,
    random_words,
)


def write_corpus(spark, data_dir, rows, benchmark_texts):
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, enumerate(benchmark_texts), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_drops_or_redacts_its_target_documents(spark, out):
    rng = random.Random(3)
    clean_rows = [(1000 + n, random_sentences(rng, 20)) for n in range(100)]
    benchmark_text = random_sentences(rng, 4)
    # The corrupted texts and the password are synthetic test data.
    low_quality_rows = [
        (2000 + n, "!! ".join(random_words(rng, 80)).upper()) for n in range(20)
    ]
    duplicate_rows = [
        (3000, clean_rows[0][1]),
        (3001, f"{clean_rows[1][1]} One more sentence."),
    ]
    contaminated_row = (4000, f"{random_sentences(rng, 5)} {benchmark_text}")
    text_before_secret = random_sentences(rng, 9)
    input_rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        contaminated_row,
        (5000, f"{text_before_secret} password=hunter22"),
    ]
    docs_df = write_corpus(
        spark, out, [*input_rows, *make_edge_case_rows()], [benchmark_text, None]
    )

    expected_ids = {doc_id for doc_id, _ in input_rows}
    expected_dtypes = docs_df.dtypes
    for (_, transform), dropped_rows in zip(
        corpus_pipeline.STAGES,
        [low_quality_rows, duplicate_rows, [contaminated_row], []],
    ):
        docs_df = stage(transform(spark, docs_df, out))
        expected_ids = expected_ids - dict(dropped_rows).keys()
        actual = docs_df.where("doc_id BETWEEN 1000 AND 5000").collect()
        assert docs_df.dtypes == expected_dtypes
        assert sorted(row.doc_id for row in actual) == sorted(expected_ids)
        assert all(row.n_chars == len(row.text) for row in actual)

    model = PieceModel(tokenizer_path(jobs.PIECE_VOCABULARY))
    decoded_df = decode_pieces(corpus_pipeline.encode(spark, docs_df, out), model)[
        "doc_id", "text"
    ]
    assert_same_rows(decoded_df.collect(), docs_df["doc_id", "text"].collect())
    assert {*clean_rows, (5000, f"{text_before_secret} password=[REDACTED]")} <= set(
        decoded_df.collect()
    )


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_stages(spark, out):
    write_corpus(spark, out, [], [])
    stage_glob = f"{application_folder(spark)}/stage-*"
    stages_before = set(names_matching(spark, stage_glob))
    result_df = corpus_pipeline.run(spark, out)
    assert result_df.collect() == [] and result_df.columns[-3:] == [
        "ids",
        "n_tokens",
        "lossless",
    ]
    assert len(set(names_matching(spark, stage_glob)) ^ stages_before) == 1


@pytest.mark.usefixtures("spark")
def test_cli_runs_corpus_job(small_dir, capsys):
    assert cli.main(["html_extraction", "--data", small_dir], JOBS) == 0
    assert "n_chars" in capsys.readouterr().out
