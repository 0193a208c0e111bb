"""Document fingerprints that stay alike when part of a text changes.

Triplets of bytes are hashed into buckets and counted.  The fingerprint
tells for every bucket in which quartile of all buckets its count lies, and
roughly how long the text is.  Two fingerprints are compared by how far
apart their quartiles are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import slices, text_column

#: Buckets; the fingerprint takes two bits for each.
BUCKETS = 256
#: Distances from a byte to the other two of its triplet.  Every other byte
#: tells texts of one language apart better than bytes in a row do.
SECOND, THIRD = 2, 4
#: Bytes counted at a time.
STEP = 1 << 20
#: Mean difference per bucket at which two texts count as unrelated.
UNRELATED = 1.5
#: Difference of a bucket by the distance of its quartiles; opposite ends count double.
_DIFFERENCE = np.array([0, 1, 2, 6])


def fingerprint(text: str) -> str:
    """Hexadecimal digest: two digits for the length, then the quartile of each bucket.

    Equal texts have equal digests.  A text under five bytes counts nothing.
    """
    data, counts = np.frombuffer(text.encode(errors="replace"), np.uint8), np.zeros(BUCKETS, np.int64)
    for begin in range(0, len(data) - THIRD, STEP):
        part = data[begin:begin + STEP + THIRD].astype(np.uint32)
        keys = part[:-THIRD] | part[SECOND:SECOND - THIRD] << 8 | part[THIRD:] << 16
        keys *= np.uint32(0x9E3779B1)
        keys ^= keys >> np.uint32(15)
        keys *= np.uint32(0x85EBCA77)
        counts += np.bincount(keys >> np.uint32(33 - BUCKETS.bit_length()), minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(limits, counts).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return f"{min(255, round(8 * math.log2(len(data) + 1))):02x}{packed.tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """1 for equal fingerprints, 0 for those as far apart as unrelated texts, or farther."""
    a, b = (np.frombuffer(bytes.fromhex(digest), np.uint8) for digest in (one, other))
    apart = [np.abs((a[1:] >> k & 3).astype(int) - (b[1:] >> k & 3)) for k in (0, 2, 4, 6)]
    lengths = max(0, abs(int(a[0]) - int(b[0])) - 4) / 64
    return max(0.0, 1 - (float(_DIFFERENCE[np.stack(apart)].mean()) + lengths) / UNRELATED)


def compare_fingerprints(rows: DataFrame, first: str, others: list[str], keep: list[str] | None = None) -> DataFrame:
    """Fingerprint the text columns ``first`` and ``others``, and compare ``first`` with each other one.

    Returns doc_id, the columns ``keep``, for every text column NAME its
    fingerprint as NAME_print, and for the others NAME_likeness.  A null text counts as empty.  Every row
    stands for itself, so null or repeated ids and further columns change
    nothing.
    """
    kept = keep or []

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, first):
            columns = {name: batch.column(name) for name in ("doc_id", *kept)}
            prints = {name: [fingerprint(text) for text in text_column(batch, name).to_pylist()]
                      for name in (first, *others)}
            columns |= {f"{name}_print": pa.array(found, pa.string()) for name, found in prints.items()}
            columns |= {f"{name}_likeness": pa.array(list(map(likeness, prints[first], prints[name])), pa.float64())
                        for name in others}
            yield pa.RecordBatch.from_pydict(columns)

    schema = ["doc_id long", *(f"`{name}` {kind}" for name, kind in rows.select(*kept).dtypes), *(f"{name}_print string" for name in (first, *others)),
              *(f"{name}_likeness double" for name in others)]
    return rows.select(rows["doc_id"].cast("long"), first, *others, *kept).mapInArrow(compare, ", ".join(schema))
