"""Pack whole documents into as few fixed-length token sequences as possible.

Bin packing needs only how many pieces have each length, and lengths run from 1
to the sequence length.  So Spark tokenizes and counts, the plan is made on that
small histogram whatever the corpus size, and Spark places every piece by its
rank among pieces of the same length.

The plan first fixes sets of pieces that some best packing surely contains
(Martello and Toth's dominance criterion), then packs the rest best-fit, longest
first.
"""

from __future__ import annotations

import heapq
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.jobs_support import map_texts, stored
from farebox.llm.text_arrays import Texts
from farebox.llm.token_ids import piece_ids

SEQUENCE_TOKENS = 2048
END_ID = 0


@dataclass
class Plan:
    """Placements for runs of equally long pieces, and the number of sequences.

    A run is (length, first rank, first sequence, pieces per sequence, offset):
    pieces of that length, by rank, fill consecutive sequences from that offset.
    """

    capacity: int
    left: dict[int, int]
    sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    used: dict[int, int] = field(default_factory=dict)

    def place(self, length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        rank = self.used.get(length, 0)
        self.runs.append((length, rank, sequence, each, offset))
        self.used[length] = rank + sequences * each
        self.left[length] -= sequences * each

    def close(self, lengths: tuple[int, ...], sequences: int) -> None:
        """Fill ``sequences`` new sequences with one piece of each given length."""
        offset = 0
        for length in lengths:
            self.place(length, self.sequences, sequences, 1, offset)
            offset += length
        self.sequences += sequences


def dominant_set(sizes: list[int], largest: int, capacity: int, left: dict[int, int]) -> tuple[int, ...] | None:
    """Pieces that can share a sequence with ``largest`` in some best packing, if provable.

    ``sizes`` are the remaining lengths in ascending order.  A set dominates when
    every other set that holds ``largest`` could be swapped for it piece by piece.
    """

    def fitting(room: int, taken: tuple[int, ...]) -> int | None:
        at = int(np.searchsorted(sizes, room, "right")) - 1
        while at >= 0 and left[sizes[at]] <= taken.count(sizes[at]):
            at -= 1
        return sizes[at] if at >= 0 else None

    room = capacity - largest
    second = fitting(room, (largest,))
    if second is None:
        return (largest,)
    smallest = sizes[0]
    if second == room or 2 * smallest > room:
        return (largest, second)
    if 3 * smallest > room:
        third = fitting(room - second, (largest, second))
        above = int(np.searchsorted(sizes, third or 0, "right"))
        if third and (above == len(sizes) or 2 * sizes[above] > room):
            return (largest, second, third)
    return None


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Pack pieces given as {length: how many} into sequences of ``capacity``."""
    plan = Plan(capacity, {k: n for k, n in counts.items() if n > 0})
    shrunk = True
    while shrunk:
        shrunk = False
        for largest in sorted(plan.left, reverse=True):
            while plan.left[largest] > 0:
                sizes = sorted(k for k, n in plan.left.items() if n > 0)
                chosen = dominant_set(sizes, largest, capacity, plan.left)
                if chosen is None:
                    break
                plan.close(chosen, min(plan.left[k] // chosen.count(k) for k in chosen))
                shrunk = True
    open_runs: list[tuple[int, int, int]] = []  # room, first sequence, how many sequences
    for length in sorted((k for k, n in plan.left.items() if n > 0), reverse=True):
        full = []
        while plan.left[length]:
            while open_runs and open_runs[0][0] < length:
                full.append(heapq.heappop(open_runs))
            if open_runs:
                room, first, many = heapq.heappop(open_runs)
            else:
                room, first, many = capacity, plan.sequences, -(-plan.left[length] // (capacity // length))
                plan.sequences += many
            each = min(room // length, plan.left[length])
            now = min(many, plan.left[length] // each)
            plan.place(length, first, now, each, capacity - room)
            if room > each * length:
                heapq.heappush(open_runs, (room - each * length, first, now))
            if now < many:
                heapq.heappush(open_runs, (room, first + now, many - now))
        for run in full:
            heapq.heappush(open_runs, run)
    return plan


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's token ids and an end id, cut only where longer than a sequence.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers), and the ids themselves if asked for.  When a
    document is cut, its first piece takes the odd length.  A NULL or empty text
    gives one piece that holds only the end id.
    """

    def cut(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        ids, bounds = piece_ids(tokenizer_file).encode(texts)
        found = []
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
            ends = range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)
            start = 0
            for piece, end in enumerate(ends):
                found.append((row, piece, start, end - start, zlib.crc32(own[start:end]), own[start:end] if with_ids else None))
                start = end
        row, piece, start, length, crc, own = zip(*found)
        out = {
            "doc_id": rows[0].take(pa.array(row)),
            "piece": pa.array(piece, pa.int32()),
            "start": pa.array(start, pa.int64()),
            "length": pa.array(length, pa.int64()),
            "ids_crc32": pa.array(crc, pa.int64()),
        }
        return out | ({"ids": pa.array(own, pa.list_(pa.int32()))} if with_ids else {})

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_texts(docs, text, [doc_id], cut, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Give every piece of every document its sequence and its offset there.

    Returns the columns of ``token_pieces`` with sequence_id and offset.  Every
    row is packed, repeated rows too; an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, doc_id, text, with_ids), "token-pieces")
    # A length may hold a third of all pieces, so ranks are counted in shares of it.
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    pieces = pieces.withColumn("share", share)
    per_share = pieces.groupBy("length", "share").count()
    counts = {r["length"]: r["n"] for r in per_share.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_share.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranks_before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within)).join(firsts, ["length", "share"])
    ranked = ranked.withColumn("rank", F.col("rank") - 1 + F.col("ranks_before")).drop("share", "ranks_before")
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)

    def place(batches):
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first_rank, first, each, offset = runs[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            sequence, slot = np.divmod(rank - first_rank, each)
            out = {c: batch.column(c) for c in columns}
            out |= {"sequence_id": pa.array(first + sequence), "offset": pa.array(offset + slot * length)}
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    columns = [c for c in pieces.columns if c != "share"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
