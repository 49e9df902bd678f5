"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.operators.columns import create_local_dataframe

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  \t\n",
        "a",
        " a",
        "a ",
        "a  b   ",
        "One\nTwo\r\nthree.\n\nFour\x0bfive",
    ),
    *(
        "a▁b ▁ ▁▁c",
        "<s> </s> <unk> <0x41>",
        "x<|endoftext|>y <|startoftext|>. z",
        "\x00\x01 \x7f",
    ),
    *(
        "ÉCOLE école İstanbul ΟΔΟΣ. Straße",
        "e\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE}x",
    ),
    *("no\xa0break \xa0 \N{EM SPACE} wide", "航空便で送ります。", "📦📦 🚚"),
    *("it's 1,234.50; isn't it?!", "\N{BOM}marked", "x" * 3000),
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "_key0 _salt block count draw fingerprint home item_id label listed origin position prefix row "
    "score shard shingle spans text_hash token votes word words"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in a is it".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate pseudo-words mixed with about one third English function words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def random_sentences(rng: random.Random, count: int) -> str:
    """Generate a text of `count` random sentences."""
    sentences = [" ".join(random_words(rng, rng.randint(5, 18))) for _ in range(count)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and long texts, extreme and null IDs, and a duplicate row and ID."""
    rng = random.Random(1)
    duplicate_row = (100, random_sentences(rng, 3))
    edge_id_rows = [
        (-(2**63), random_sentences(rng, 2)),
        (2**63 - 1, random_sentences(rng, 2)),
        (None, random_sentences(rng, 2)),
    ]
    duplicate_id_rows = [
        (101, random_sentences(rng, 2)),
        (101, random_sentences(rng, 2)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (99, random_sentences(rng, 5000)),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *edge_id_rows,
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in _CONFLICTING_COLUMNS})


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
