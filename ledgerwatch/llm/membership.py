"""Fixed-size membership filters, to leave rows out before a shuffle.

A filter is one bitmap over remainders of whole numbers.  It never misses a
member and lets some others through, so an exact join must follow.  Its size
does not depend on the data; as it fills up, it only stops saving work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.words import per_batch

REMAINDERS = 8388593  # a prime just under 2**23: one MB of bits
_PAGE_BITS = 1 << 15  # bits in one bitmap of Spark's bitmap functions


def build(values: DataFrame) -> np.ndarray:
    """The filter of a DataFrame with one column of whole numbers, as one flag per remainder."""
    at = F.pmod(F.col(values.columns[0]).cast("long"), F.lit(REMAINDERS))
    pages = (
        values.select(at.alias("at"))
        .groupBy(F.floor(F.col("at") / _PAGE_BITS).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("at") % _PAGE_BITS).alias("bits"))
        .collect()
    )
    out = np.zeros((REMAINDERS // _PAGE_BITS + 1, _PAGE_BITS // 8), dtype=np.uint8)
    for r in pages:
        out[r["page"]] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return out.ravel()


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, false only if it is surely not a member."""
    at = values.astype(np.int64) % REMAINDERS
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def only(values: DataFrame, name: str = "doc_id", inside: bool = True):
    """A ``mapInArrow`` function for rows that may be members by column ``name``.

    With ``inside`` false, it passes exactly the rows that surely are none.
    """
    bits = build(values)

    def some(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(may_hold(bits, batch[name].to_numpy()) == inside))

    return per_batch(some)
