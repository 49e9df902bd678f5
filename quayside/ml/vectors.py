"""Build sparse MLlib vectors from plain columns.

MLlib's assemblers describe every slot in the column metadata, which is held in the session and in
each file's footer. The metadata of these vectors holds only their size, regardless of dimension.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from quayside.functions.expressions import alias_columns

# MLlib's type tag for a serialised sparse vector.
_SPARSE_VECTOR_TYPE = 0


def sparse_vector(name: str, size: int, entries: list[tuple[Column, Column]]) -> Column:
    """Build a sparse vector column from (index, value) pairs given in ascending index order."""
    indices, values = (array(*columns) for columns in zip(*entries, strict=True))
    fields = {
        "type": lit(_SPARSE_VECTOR_TYPE),
        "size": lit(size),
        "indices": indices,
        "values": values,
    }
    # The underlying struct cannot be cast to VectorUDT, so round-trip it through JSON.
    vector_json = to_json(struct(struct(*alias_columns(fields)).alias(name)))
    vector = from_json(vector_json, StructType().add(name, VectorUDT()))[name]
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})
