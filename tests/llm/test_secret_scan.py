"""Test secret scanning against a reference implementation. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from quayside.llm import jobs
from tests.llm.corpora import create_documents_df

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RANDOM_KEY = "Zk9xQ2vB7mN4pL8sT1wR5yU3aD6fG0hJ"


def find_expected_spans(text):
    spans = [
        (*m.span(), "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[0])


def make_fuzz_text(rng):
    def make_random_string(alphabet):
        return "".join(
            rng.choices(alphabet, k=rng.choice([3, 5, 6, 15, 16, 19, 20, 23, 24, 70]))
        )

    fragments = [
        *(
            "password",
            "PassWd",
            "SECRET",
            "token",
            "apikey",
            "Api_Key",
            "ſecret",
            "AKIA",
            "a" * 25,
        ),
        *("=", "=", ":", " = ", '"', "'", " ", "\n", "é", "📦"),
        *map(
            make_random_string,
            (
                "0123456789abcdef",
                string.ascii_uppercase,
                string.ascii_letters + "0123+/",
            ),
        ),
    ]
    return "".join(rng.choices(fragments, k=rng.randint(1, 40)))


def test_job_span_counts_and_digests_match_reference(spark, sample_dir):
    text_by_id = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    rows = jobs.secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(text_by_id) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_expected_spans(text_by_id[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        counts = Counter(kind for *_, kind in spans)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    text = f'📦 Api_Key" : "{"a" * 24}" token=short'
    create_documents_df(spark, [(1, text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "assign:2:38,hex:14:38"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert jobs.secret_scan(spark, str(tmp_path)).collect() == [
        (1, 1, 0, 1, digest, spans)
    ]
