"""Test the label model against known accuracies and the quality scorer against held-out labels."""

import random

import numpy as np
import pytest

from quayside.llm import jobs
from quayside.llm.quality import drop_low_quality, score_quality, train_quality_scorer
from quayside.llm.weak_labels import fit_label_model
from quayside.operators.columns import create_local_dataframe
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    random_sentences,
    random_words,
)


def make_corrupted_text(rng):
    """Generate synthetic, deliberately corrupted text."""
    words = random_words(rng, 60)
    uppercase_text = "!! ".join(words).upper()
    repetitive_text = " ".join(sorted(words[:5] * 12))
    return rng.choice(
        [uppercase_text, repetitive_text, " | ".join(words), "### ".join(words)]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    rows = [
        (1000 + n, random_sentences(rng, 6) if n % 4 else make_corrupted_text(rng))
        for n in range(500)
    ]
    return create_documents_df(spark, [*rows, *make_edge_case_rows()])


@pytest.fixture(scope="module")
def scorer(corpus):
    return train_quality_scorer(corpus, training_texts=300)


def test_label_model_recovers_accuracies_from_votes(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = fit_label_model(
        create_local_dataframe(spark, zip(votes.tolist()), "votes array<int>"), 5
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_keeps_clean_text_and_drops_corrupted_text_on_unseen_data(spark, scorer):
    rng = random.Random(9)
    clean_rows = [(n, random_sentences(rng, 1 + n % 9)) for n in range(50)]
    filtered_df = drop_low_quality(
        create_documents_df(
            spark, clean_rows + [(n, make_corrupted_text(rng)) for n in range(50)]
        ),
        scorer,
    )
    assert filtered_df.collect() == create_documents_df(spark, clean_rows).collect()
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_scores_every_edge_case_row(spark, scorer):
    scored_rows = score_quality(
        create_documents_df(spark, make_edge_case_rows()), scorer
    ).collect()
    for (doc_id, text), row in zip(make_edge_case_rows(), scored_rows, strict=True):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert (row.score == 0) == (not (text or "").strip())


def test_training_is_independent_of_partitioning(corpus, scorer):
    retrained_scorer = train_quality_scorer(corpus.repartition(3), training_texts=300)
    assert np.allclose(retrained_scorer.weights, scorer.weights)


def test_scorer_trained_on_empty_corpus_returns_neutral_score(spark):
    scorer = train_quality_scorer(create_documents_df(spark, []))
    assert score_quality(
        create_documents_df(spark, [(1, "Some text.")]), scorer
    ).first() == (1, 0.5, True)
    assert score_quality(create_documents_df(spark, []), scorer).collect() == []


def test_job_agrees_with_manual_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_rows = (
        jobs.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.kept for row in scored_rows if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in scored_rows if row.quality == 0]) <= 0.1
