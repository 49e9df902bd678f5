"""Encode documents as SentencePiece ids with reproducible subword sampling, and decode them.

Training on a new segmentation each epoch (subword regularisation) makes a model robust to how words
are split. Both operators work row by row, without a shuffle, and pass all other columns through.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from quayside.llm.batches import slice_batches
from quayside.llm.documents import text_or_empty
from quayside.llm.piece_lattice import PieceModel

ALPHA = 0.5

# Keep slices small: the lattice uses over 100 times the memory of its input text.
_SLICE_BYTES = 2**18
_DECODE_BATCH_ROWS = 256


def sample_pieces(
    docs: DataFrame, model: PieceModel, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Set the ``encoding`` column to the sampled ``ids`` and a ``lossless`` round-trip flag.

    Sampling is seeded by ``doc_id`` and ``seed``, so it is deterministic across partitionings and
    retries. Duplicate rows get the same ids, and a null id is treated like any other key. A high
    ``alpha`` favours the most likely segmentation, and 0 samples uniformly. A null text is treated
    as empty and yields no ids.
    """

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        encodings = []
        for batch in slice_batches(
            [pa.record_batch([texts, seeds], ["text", "seed"])], _SLICE_BYTES
        ):
            ids = model.sample(batch["text"], batch["seed"].to_numpy(), alpha)
            lossless = pc.equal(model.decode(ids), batch["text"])
            encodings.append(
                pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])
            )
        return pa.concat_arrays(encodings)

    encode_udf = arrow_udf(encode, "ids array<int>, lossless boolean")
    row_seed = xxhash64(lit(seed), col("doc_id").cast("long"))
    return docs.withColumn("encoding", encode_udf(text_or_empty(), row_seed))


def decode_pieces(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Decode the piece ids in ``ids_col`` into the ``text`` column.

    A null list decodes to an empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        batches = (id_lists.slice(start, _DECODE_BATCH_ROWS) for start in starts)
        return pa.concat_arrays([model.decode(batch) for batch in batches])

    return df.withColumn("text", arrow_udf(decode, "string")(ids_col))
