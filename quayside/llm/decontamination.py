"""Find benchmark passages in a corpus with a prefix-filtered set join, using only DataFrames.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. If
a match may miss m of them, it must contain one of the first m + 1, the prefix; for exact matches
that is just the rarest shingle. Documents are joined on the prefixes. A shingle's offset in its
window determines where the window would start. Out-of-bounds candidates are discarded, and the rest
are verified by comparing words. Hashes and frequencies therefore affect only the number of
candidates, never the result.

Document text is never shuffled. The benchmark is broadcast instead, split into as many blocks as
needed to keep each broadcast small.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quayside.llm.arrays import let
from quayside.llm.documents import (
    KEY,
    ascii_lower,
    select_keyed_texts,
    split_by_keys,
    text_or_empty,
)
from quayside.operators.lookup import (
    BROADCAST_BYTES,
    join_lookup,
    estimate_size_in_bytes,
)
from quayside.workspace import stage

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SHINGLE_WORDS = 3


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for detecting overlap with a benchmark.

    A window of ``window_words`` words matches where a document has at least ``containment_percent``
    of its shingles at the same offsets; values below 100 also match passages with a few words
    replaced. A document is contaminated when matches cover at least ``contaminated_percent`` of
    its words.
    """

    window_words: int = 13
    containment_percent: int = 100
    contaminated_percent: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Measure each document's overlap with a benchmark table of ``item_id`` and ``text``.

    Returns the document's ``KEY``, ``n_words``, ``n_hit`` (words covered by any matching window),
    the sorted ``item_ids`` of the matches, and ``contaminated``. An item shorter than a window is
    treated as a single window. Null texts have no words, so they never match. An item with a null
    id can match but is omitted from ``item_ids``. Exact duplicate rows count once in either table;
    a null ``doc_id`` is treated like any other id.
    """
    words = select_keyed_texts(docs).select(
        *KEY, _extract_words(col("text")).alias("words")
    )
    windows = stage(_benchmark_windows(benchmark, config.window_words))
    widths = sorted(row[0] for row in windows.select("width").distinct().collect())
    shingles = _document_shingles(words, widths or [SHINGLE_WORDS])

    prefixes = stage(
        _window_prefixes(windows, shingles, config.containment_percent, block_bytes)
    )
    candidates = _search_broadcast_blocks(
        prefixes, block_bytes, lambda block: _find_candidates(shingles, block)
    )
    verified = candidates.withColumn(
        "hit", when(_is_contained(), struct("span", "item_id"))
    )
    overlap_stats = verified.groupBy(*KEY, "n_words").agg(
        _count_covered_positions(sort_array(collect_set("hit.span"))).alias("n_hit"),
        sort_array(collect_set("hit.item_id")).alias("item_ids"),
    )
    meets_threshold = 100 * col("n_hit") >= config.contaminated_percent * col("n_words")
    return overlap_stats.withColumn(
        "contaminated", (col("n_hit") > 0) & meets_threshold
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    overlap_stats = find_contamination(docs, benchmark, config)
    _, clean_docs = split_by_keys(
        docs, stage(overlap_stats.where("contaminated").select(*KEY))
    )
    return clean_docs


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD), 0)


def _shingle_hash(words_col: str, position_col: str, width: int) -> Column:
    return xxhash64(*[get(words_col, col(position_col) + i) for i in range(width)])


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct ``window`` arrays with their shingle ``width``."""
    items = benchmark.select("item_id", _extract_words(text_or_empty()).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        items.where(size("words") > 0)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("words", col("start"), window_words).alias("window"))
        .distinct()
        .withColumn("width", least(size("window"), lit(SHINGLE_WORDS)))
    )


def _document_shingles(words: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one shingle per ``position`` and width; documents with no words get a null position."""
    positions = words.select("*", posexplode_outer("words").alias("position", "word"))
    hashes = [_shingle_hash("words", "position", width) for width in widths]
    shingle = hashes[0] if len(hashes) == 1 else explode_outer(array(*hashes))
    return positions.drop("word").withColumn("shingle", shingle)


def _window_prefixes(
    windows: DataFrame,
    corpus_shingles: DataFrame,
    containment_percent: int,
    block_bytes: int,
) -> DataFrame:
    """Return each window's ``spare`` + 1 shingles with the lowest corpus frequency.

    ``spare`` is the number of shingle mismatches allowed for the window.
    """
    offsets = sequence(lit(0), size("window") - col("width"))
    window_shingles = windows.withColumn("offset", explode(offsets)).select(
        "item_id",
        array_join("window", " ").alias("passage"),
        size("window").alias("length"),
        "offset",
        # xxhash64 skips nulls, so a short window gets the hash of a narrower shingle.
        _shingle_hash("window", "offset", SHINGLE_WORDS).alias("shingle"),
    )
    frequencies = _search_broadcast_blocks(
        stage(window_shingles.select("shingle").distinct()),
        block_bytes,
        lambda block: corpus_shingles.join(block, "shingle").groupBy("shingle").count(),
    )
    sort_key = struct(zeroifnull("count").alias("count"), "shingle", "offset")
    max_mismatches = floor(count("*") * (100 - containment_percent) / 100).cast("int")
    return (
        join_lookup(window_shingles, frequencies, ["shingle"])
        .groupBy("item_id", "passage", "length")
        .agg(
            sort_array(collect_list(sort_key)).alias("ordered"),
            max_mismatches.alias("spare"),
        )
        .select("*", inline(F.slice("ordered", 1, col("spare") + 1)))
        .drop("ordered", "count")
    )


def _find_candidates(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each candidate ``span`` with its words, keeping at least one row per document."""
    start = col("position") - col("offset")
    length = col("length")
    in_bounds = (start >= 0) & (start + length <= size("words"))
    join_condition = (col("shingle") == col("prefix")) & in_bounds
    return (
        shingles.join(
            prefixes.withColumnRenamed("shingle", "prefix"), join_condition, "left"
        )
        .where(length.isNotNull() | (zeroifnull("position") == 0))
        .select(
            *KEY,
            size("words").cast("long").alias("n_words"),
            struct(start.alias("start"), (start + length).alias("end")).alias("span"),
            array_join(F.slice("words", start + 1, length), " ").alias("stretch"),
            "passage",
            "spare",
            "item_id",
        )
    )


def _is_contained() -> Column:
    """Check that ``stretch`` matches ``passage`` with at most ``spare`` mismatched shingles."""

    def to_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, SHINGLE_WORDS))

    actual, expected = (
        let(split(name, " "), to_shingles) for name in ("stretch", "passage")
    )
    mismatches = size(
        array_remove(zip_with(actual, expected, lambda a, b: a == b), True)
    )
    max_mismatches = col("spare")
    return (col("stretch") == col("passage")) | (
        (max_mismatches > 0) & (mismatches <= max_mismatches)
    )


def _search_broadcast_blocks(
    staged_df: DataFrame, block_bytes: int, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``search`` on one broadcast block of about ``block_bytes`` at a time; union the results."""
    num_blocks = max(
        1,
        math.ceil(
            staged_df.select(estimate_size_in_bytes(staged_df)).first()[0] / block_bytes
        ),
    )
    block_id = pmod(xxhash64(*staged_df.columns), lit(num_blocks))
    results = [
        stage(search(broadcast(staged_df.where(block_id == i))))
        for i in range(num_blocks)
    ]
    return reduce(DataFrame.union, results)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    initial = struct(lit(0).cast("long").alias("total"), lit(0).alias("reach"))
    return aggregate(spans, initial, merge_span)["total"]
