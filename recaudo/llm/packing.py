"""Pack documents into fixed-length training sequences by shortest-pack-first over their lengths."""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.numbering import number_rows


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Packing patterns, each as (number of sequences, the lengths they hold in order).

    Lengths are placed longest first. Each goes to the sequences that are shortest so far, if it
    fits there, else it opens as many new ones as the rest of that length fills. Only counts of
    equal patterns are kept, so the work depends on the distinct lengths and not on the number of
    documents.
    """
    packs: list[tuple[int, int, int, tuple | None]] = []  # (tokens, serial, sequences, pattern as a linked list)
    serial = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        grown = []
        while left:
            if packs and packs[0][0] + length <= capacity:
                tokens, _, count, pattern = packs.pop(0)
            else:
                tokens, count, pattern = 0, -(-left // (capacity // length)), None
            used = min(left, count)
            serial += 1
            if used < count:
                packs.insert(0, (tokens, serial, count - used, pattern))
            grown_pack = (tokens + length, serial + 1, used, (length, pattern))
            serial += 1
            left -= used
            if grown_pack[0] + length <= capacity:
                insort(packs, grown_pack)
            else:
                grown.append(grown_pack)
        for pack in grown:
            insort(packs, pack)
    patterns = []
    for _, _, count, pattern in packs:
        lengths = []
        while pattern:
            length, pattern = pattern
            lengths.append(length)
        patterns.append((count, lengths[::-1]))
    return patterns


def slots(patterns: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """Where the pieces of each length go: from the ``first`` piece of that length on, one to each
    sequence from ``sequence`` on, at ``offset``."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int, key: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` so that no sequence holds over ``capacity`` tokens.

    ``key`` names the columns that tell pieces apart. The driver sees the histogram of lengths,
    which has at most ``capacity`` rows. Pieces are then numbered within their length and find
    their place by that number. Every piece must have 1 to ``capacity`` tokens; an empty table
    gives an empty one. ``pieces`` is read several times: pass a stored table.
    """
    histogram = {row[length]: row["n"] for row in pieces.groupBy(length).agg(F.count("*").alias("n")).collect()}
    if any(size is None or not 0 < size <= capacity for size in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = slots(shortest_pack_first(histogram, capacity))
    first_of = (places["length"].to_numpy(np.int64) << 44) + places["first"].to_numpy(np.int64)
    sequence, offset = places["sequence"].to_numpy(np.int64), places["offset"].to_numpy(np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own = (size.to_numpy(np.int64) << 44) + rank.to_numpy(np.int64)
        at = np.searchsorted(first_of, own, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + own - first_of[at], "offset": offset[at]})

    return (number_rows(pieces, [length], key, "_rank").withColumn("_place", place(F.col(length), F.col("_rank")))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_rank", "_place"))


def sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: sequence_id and ``capacity`` ids, filled up with ``pad_id``.

    ``packed`` has sequence_id, offset and ids (binary, little-endian unsigned 32-bit).
    """
    filler = F.lit(pad_id.to_bytes(4, "little") * capacity)
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("offset", "ids"))), F.lit(b"").cast("binary"),
                         lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids")).select(
        "sequence_id", F.substring(F.concat("ids", filler), 1, 4 * capacity).alias("ids"))
