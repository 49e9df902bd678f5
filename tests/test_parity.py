"""Test that the distributed operators match the reference implementations they replace."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql.functions import col, concat, lit

from quayside.functions.csv_fields import split_fields
from quayside.ml.encoders import StandardEncoder
from quayside.operators.quantiles import QUARTILES, quantiles
from quayside.plans.cleaning import clean_shipments
from quayside.plans.correlation import pairwise_matrix
from quayside.schema import CATEGORICALS, ID, NUMERICS, OUTCOME
from quayside.sources.tables import load_table


def reference_split_line(line):
    """Split a CSV line into fields with a state machine; return None if quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(spark):
    # Fuzz with synthetic lines of random commas, quotes and other characters.
    rng = random.Random(11)
    lines = {
        "".join(rng.choices(',,"""a \\\n', k=rng.randrange(12))) for _ in range(30_000)
    }
    df = spark.createDataFrame(zip(lines), "line string")
    actual = df.select("line", split_fields(col("line"), 3)).collect()

    def three_fields_or_none(fields):
        return fields if fields and len(fields) == 3 else None

    records = {line: three_fields_or_none(fields) for line, fields in actual}
    assert records == {
        line: three_fields_or_none(reference_split_line(line)) for line in lines
    }
    assert sum(map(bool, records.values())) > 1000


def test_quartiles_match_spark_exact_quantiles(spark, small_dir):
    raw_df = load_table(spark, small_dir, "shipments")
    actual = [list(q.values) for q in quantiles(raw_df, NUMERICS, QUARTILES).values()]
    assert actual == raw_df.approxQuantile(list(NUMERICS), list(QUARTILES), 0)


def test_pairwise_correlation_matrix_matches_pandas(spark, small_dir):
    raw_df = load_table(spark, small_dir, "shipments")
    pandas_df = raw_df.drop(ID).toPandas()
    for name in CATEGORICALS:
        pandas_df[name] = pandas_df[name].astype("category").cat.codes
    actual = {(a, b): r for a, b, _, r in pairwise_matrix(raw_df).collect()}
    assert actual == pytest.approx(pandas_df.corr().stack().to_dict())


def test_feature_vectors_match_mllib_pipeline(spark, small_dir):
    cleaned_df = clean_shipments(spark, small_dir)
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICALS] for suffix in ("index", "one_hot")
    )
    stages = [
        StringIndexer(
            inputCols=list(CATEGORICALS), outputCols=index_cols, handleInvalid="keep"
        ),
        StringIndexer(
            inputCol=OUTCOME, outputCol="expected_label", handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(inputCols=list(NUMERICS), outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=[*one_hot_cols, "scaled"], outputCol="expected"),
    ]
    # Prefix every value because MLlib rejects empty strings as categories.
    prefixed_cols = {name: concat(lit("is "), name) for name in CATEGORICALS}
    vectors_df = (
        StandardEncoder.fit(cleaned_df).vectorise(cleaned_df).withColumns(prefixed_cols)
    )
    for row in Pipeline(stages=stages).fit(vectors_df).transform(vectors_df).collect():
        assert row.label == row.expected_label
        assert np.allclose(row.features.toArray(), row.expected.toArray())
