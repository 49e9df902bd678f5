"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from quayside.llm import jobs, jobs_sql
from quayside.llm.components import connected_components
from quayside.llm.minhash import SimilarityConfig
from quayside.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from quayside.operators.columns import create_local_dataframe
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    random_words,
    tokenize_on_whitespace,
)


def get_shingles(text, size):
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def compute_expected_groups(rows, similarity):
    shingle_sets = [
        (doc_id, get_shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        intersection_size = len(set_a & set_b)
        if 100 * intersection_size >= similarity.percent * (
            len(set_a) + len(set_b) - intersection_size
        ):
            min_root, max_root = sorted((roots[id_a], roots[id_b]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def make_near_duplicate_rows():
    """Build a near-threshold cluster with variants, a transitive chain and many exact duplicates."""
    rng = random.Random(0)
    base = random_words(rng, 120)
    chain = [random_words(rng, 150)]
    cluster = [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *cluster,
        *[apply_random_edits(rng, words, 1) for words in cluster[:60]],
        *chain,
        *[chain[3]] * 80,
    ]
    texts += [["A", "b"], ["a", "B"], ["a", "b", "c"], ["la"] * 9, ["la"] * 30]
    ids = rng.sample(range(1000, 9000), len(texts))
    return [*make_edge_case_rows(), *zip(ids, map(" ".join, texts))]


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(SimilarityConfig(), 2**19), (SimilarityConfig(3, 85), 15_000)],
    ids=["whole homes", "tiled homes"],
)
def test_groups_match_brute_force_comparison(spark, similarity, block_shingles):
    rows = make_near_duplicate_rows()
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), similarity, block_shingles
    )
    assert_same_rows(groups_df.collect(), compute_expected_groups(rows, similarity))


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    expected = [
        (1, make_text("a", 100)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
        (5, None),
        (6, None),
    ]
    expected += [(None, make_text("a", 100))]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [*expected, (2, make_text("a", 80)), expected[1]])
    )
    assert_same_rows(
        deduplicated_df.collect(), create_documents_df(spark, expected).collect()
    )


def test_minhash_match_rate_approximates_jaccard_similarity():
    similarity = SimilarityConfig(shingle_words=1)
    match_rates = []
    for trial in range(40):
        words = [f"{trial}-{n}" for n in range(5000)]
        shingle_sets = similarity.shingle_sets(
            pa.array([" ".join(words), " ".join(words[:4000])])
        )
        signature_a, signature_b = map(similarity.signature, shingle_sets)
        match_rates.append((signature_a == signature_b).mean())
    assert sum(match_rates) / len(match_rates) == pytest.approx(0.8, abs=0.02)
    assert min(match_rates) * similarity.coordinates >= similarity.least_matches


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [
        *zip(range(1, 40), range(39)),
        *[(500, n) for n in range(100, 200)],
        (7, 7),
        (1, 0),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.near_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, jobs_sql.NEAR_DUPLICATE_COMPONENTS)
