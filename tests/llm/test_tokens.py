"""Test token counts and token files against full-text encoding by the reference tokenizers."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import jobs
from quayside.llm.elias_fano import EliasFano
from quayside.llm.token_counts import count_tokens
from quayside.llm.token_files import read_token_files, write_token_files
from quayside.llm.token_shard import ShardReader
from quayside.llm.tokenizer import load_tokenizer, tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, make_edge_case_rows

PIECES = jobs.PIECE_VOCABULARY
WORDS = jobs.WORD_VOCABULARY
BYTES = "byte_bpe_50k.json"
FRAGMENTS = st.sampled_from([*filter(None, EDGE_CASE_TEXTS[:-1]), *" \n.,'sA1▁\u0085"])
deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    model = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
def test_pre_token_encoding_matches_full_text_encoding(name):
    tokenizer = load_tokenizer(tokenizer_path(name))
    encode = load_reference_encoder(name)
    assert len(tokenizer.split(pa.array(["to be or not to be"])).codes) == 6

    @deterministic_settings
    @given(
        st.lists(
            st.lists(FRAGMENTS | st.characters()).map("".join), min_size=1, max_size=3
        )
    )
    def assert_matches_reference(texts):
        pre_tokens = tokenizer.split(pa.array(texts))
        token_ids = tokenizer.encode(pre_tokens.distinct.to_pylist())
        for text, codes in zip(
            texts, np.split(pre_tokens.codes, pre_tokens.bounds[1:-1])
        ):
            assert token_ids.take(codes).flatten().to_pylist() == encode(text)

    assert_matches_reference()


@pytest.mark.parametrize(
    "common_bytes", [0, 2**20], ids=["all shuffled", "common broadcast"]
)
def test_token_counts_match_reference_encoder(spark, common_bytes):
    rows = make_edge_case_rows()
    encode = load_reference_encoder(PIECES)
    tokenizer = load_tokenizer(tokenizer_path(PIECES))
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in set(rows)
    ]
    counts_df = count_tokens(create_documents_df(spark, rows), tokenizer, common_bytes)
    assert_same_rows(counts_df.collect(), expected)


@deterministic_settings
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), min_size=1).map(
        sorted
    )
)
def test_elias_fano_round_trip(values):
    restored = EliasFano.from_bytes(EliasFano.of(np.array(values)).to_bytes())
    assert restored.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_overhead_is_under_three_bits_per_value():
    values = np.random.default_rng(0).geometric(1 / 1024, 50_000).cumsum()
    encoded = EliasFano.of(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < 10 + 3
    assert (encoded.select(np.arange(len(values))) == values).all()
    with pytest.raises(ValueError, match="sorted"):
        EliasFano.of(values[::-1])


@pytest.mark.parametrize("end_id", [1, 70_000], ids=["two bytes", "four bytes"])
def test_token_files_contain_all_documents_sorted_by_id(spark, out, end_id):
    rows = make_edge_case_rows()
    encode = load_reference_encoder(WORDS)
    tokenizer = load_tokenizer(tokenizer_path(WORDS))
    manifest = write_token_files(
        create_documents_df(spark, rows), tokenizer, out, end_id, 100_000
    ).collect()
    # Simulate an orphaned shard from a failed task, which the manifest does not list.
    Path(out, "shard-000000-abandoned.tokens").write_bytes(b"cut off")
    actual = read_token_files(spark, out).orderBy("start").collect()

    expected = [
        (doc_id, [*encode(text or ""), end_id])
        for doc_id, text in rows
        if doc_id is not None
    ]
    assert len(manifest) > 2
    assert sorted((row.doc_id, row.ids) for row in actual) == sorted(expected)
    assert [row.doc_id for row in actual] == sorted(doc_id for doc_id, _ in expected)
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(len(r.ids) for r in actual)
    ]
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(b"cut off"))


def test_empty_input_produces_empty_output(spark, out):
    tokenizer = load_tokenizer(tokenizer_path(PIECES))
    empty_df = create_documents_df(spark, [])
    assert count_tokens(empty_df, tokenizer).collect() == []
    assert write_token_files(empty_df, tokenizer, out, 1).collect() == []
    assert read_token_files(spark, out).collect() == []


def test_token_jobs_match_reference_on_sample_documents(spark, small_dir):
    rows = sorted(
        spark.read.parquet(f"{small_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    encode_pieces = load_reference_encoder(PIECES)
    encode_words = load_reference_encoder(WORDS)
    counts = [
        (doc_id, len(text.encode()), len(encode_pieces(text))) for doc_id, text in rows
    ]
    actual = jobs.token_counts(spark, small_dir).collect()
    assert_same_rows(actual, [(*row, row[2] > 4096) for row in counts])

    token_ids = [np.array([*encode_words(text), 1], "<u4") for _, text in rows]
    documents = zip(rows, accumulate(map(len, token_ids), initial=0), token_ids)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in documents
    ]
    assert_same_rows(jobs.token_id_files(spark, small_dir).collect(), expected)
