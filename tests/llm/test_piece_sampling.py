"""Test subword sampling for correct distribution, determinism and lossless round trips."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import jobs
from quayside.llm.piece_lattice import PieceModel
from quayside.llm.piece_sampling import decode_pieces, sample_pieces
from quayside.llm.tokenizer import tokenizer_path
from quayside.operators.columns import create_local_dataframe
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_path(jobs.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(jobs.PIECE_VOCABULARY)
    )


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if not processor.is_unknown(piece_id := processor.piece_to_id(text[:end])):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_sample_frequencies_match_segmentation_probabilities(model, library, alpha):
    num_samples = 40_000
    weights = {
        path: math.exp(alpha * model.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations(library, "▁thé▁an▁an")
    }
    samples = model.sample(
        pa.array(["thé an an"] * num_samples), np.arange(num_samples), alpha
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    total_weight = sum(weights.values())
    assert set(counts) <= set(weights)
    for path, weight in weights.items():
        expected = num_samples * weight / total_weight
        assert abs(counts[path] - expected) <= 5 * math.sqrt(expected) + 2


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁ab\n"), min_size=1, max_size=4))
def test_encoding_round_trips_and_is_independent_of_batch(model, library, texts):
    ids = model.sample(pa.array(texts), np.arange(len(texts)), 0.3)
    assert model.decode(ids).to_pylist() == texts
    assert [library.decode(token_ids) for token_ids in ids.to_pylist()] == texts
    assert (
        model.sample(pa.array(texts[-1:]), np.array([len(texts) - 1]), 0.3)[0]
        == ids[-1]
    )


def test_sampling_is_deterministic_given_id_and_seed(spark, model, library):
    def collect_samples(df, **options):
        rows = sample_pieces(df, model, **options).collect()
        assert all(row.encoding.lossless for row in rows)
        return Counter((row.doc_id, row.text, tuple(row.encoding.ids)) for row in rows)

    docs_df = create_documents_df(spark, make_edge_case_rows())
    baseline = collect_samples(docs_df)
    assert baseline.total() == len(make_edge_case_rows())
    assert all(library.decode(list(ids)) == (text or "") for _, text, ids in baseline)
    assert (
        baseline
        == collect_samples(docs_df.repartition(3))
        != collect_samples(docs_df, seed=1)
    )
    assert "Exchange" not in get_physical_plan(sample_pieces(docs_df, model))
    assert not collect_samples(create_documents_df(spark, []))


def test_decoding_handles_null_special_and_invalid_ids(spark, model, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("So it is"), 2],
        [None, -5, 10**6],
        [3 + 0xFF],
    ]
    decoded_rows = decode_pieces(
        create_local_dataframe(spark, zip(id_lists), "ids array<int>"), model
    ).collect()
    assert [row.text for row in decoded_rows] == ["", "", "So it is", "", "\ufffd"]


def test_job_encodes_every_sample_document(spark, small_dir, library):
    text_by_id = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    rows = jobs.sampled_pieces(spark, small_dir).collect()
    assert {row.doc_id: library.decode(row.ids) for row in rows} == text_by_id
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)
