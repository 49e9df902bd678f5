"""Test that contamination detection is exact across item lengths and benchmark sizes."""

import random
import re

import pytest

from quayside.llm import jobs, jobs_sql
from quayside.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from quayside.operators.columns import create_local_dataframe
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    ascii_lower,
    make_edge_case_rows,
    random_words,
)


def create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS words"
    )


def tokenize(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def get_positional_shingles(words):
    return {(i, *words[i : i + 3]) for i in range(max(len(words) - 2, 1))}


def compute_expected_overlap(text, items, percent):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(len(item), 13)
        item_windows = [
            get_positional_shingles(item[i : i + size])
            for i in range(len(item) - size + 1)
        ]
        for i in range(len(words) - size + 1 if size else 0):
            doc_window = get_positional_shingles(words[i : i + size])
            if any(
                100 * len(window & doc_window) >= percent * len(window)
                for window in item_windows
            ):
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        0 < len(matched_positions) >= len(words) / 20,
    )


@pytest.mark.parametrize(
    ("percent", "block_bytes"),
    [(100, 4000), (70, 2**26)],
    ids=["verbatim, in blocks", "edited"],
)
def test_overlaps_match_brute_force_search(spark, percent, block_bytes):
    rng = random.Random(0)
    passages = [random_words(rng, size) for size in (1, 2, 3, 12, 13, 14, 30, 15)]
    items = [*zip([7, 8, 9, 10, 11, 12, 13, None], map(" ".join, passages))]
    items += [
        items[4],
        (20, items[6][1].upper()),
        (21, None),
        (22, "?!"),
        (23, "la " * 20),
    ]
    rows = [*make_edge_case_rows(), (200, "La, la " * 20), (201, "la " * 12)]
    for doc_id in range(300, 400):
        passage = rng.choice(passages)[rng.choice([0, 0, 1, 9]) :]
        passage = [word if rng.random() < 0.95 else "other" for word in passage]
        words = [
            *random_words(rng, rng.choice([0, 250])),
            *passage,
            *random_words(rng, doc_id % 3),
        ]
        rows.append((doc_id, rng.choice([" ", ", ", "_", "\n"]).join(words).title()))

    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)
    result_df = find_contamination(
        docs_df, benchmark_df, OverlapConfig(containment_percent=percent), block_bytes
    )
    expected = [
        (row_id, *compute_expected_overlap(text, items, percent))
        for row_id, text in set(rows)
    ]
    assert_same_rows(result_df.drop("text_hash").collect(), expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    clean_rows = [
        (1, "key " + "x " * 20),
        (2, None),
        (3, "clean"),
        (None, "clean"),
        (4, "y"),
        (4, "y"),
    ]
    contaminated_rows = [(5, "key " + "x " * 19), (3, "KEY"), (None, "key")]
    result_df = drop_contaminated(
        create_documents_df(spark, clean_rows + contaminated_rows),
        create_benchmark_df(spark, [(1, "Key")]),
    )
    assert_same_rows(
        result_df.collect(), create_documents_df(spark, clean_rows).collect()
    )


def test_handles_empty_inputs(spark):
    single_row, no_rows = [(1, "some words")], []
    assert (
        find_contamination(
            create_documents_df(spark, no_rows), create_benchmark_df(spark, single_row)
        ).count()
        == 0
    )
    (row,) = find_contamination(
        create_documents_df(spark, single_row), create_benchmark_df(spark, no_rows)
    ).collect()
    assert row[2:] == (2, 0, [], False)


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, jobs_sql.BENCHMARK_OVERLAP)
