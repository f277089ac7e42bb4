"""Pack documents into as few sequences of a fixed length as best fit allows.

Lengths are whole numbers up to the capacity, so documents and gaps fall into
as many classes at most, however many there are.  Longest first, all documents
of one length are matched in one step with the smallest gaps that hold them;
a document's rank among its equals settles which gap it gets; the gaps shrink,
and the next length follows.  The steps need only the number of documents of
each length.  Spark range-partitions the documents by length, ranks them there
and gives each its place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadlens.llm import tables, token_ids

#: Parts of each length class, so that a common length is ranked by several tasks.
PARTS = 64


def pieces(df: DataFrame, capacity: int, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Cut packed ids into pieces of ``capacity``, the last of which may be shorter.

    Returns the key, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length`` and ``ids_crc32``.  A document without ids has none.
    """
    cut = F.expr(f"""transform(
        filter(sequence(0L, CAST(length(`{ids}`) AS LONG) DIV {4 * capacity}), i -> i * {4 * capacity} < length(`{ids}`)),
        i -> struct(CAST(i AS INT) AS piece, i * {capacity} AS start,
                    least({capacity}L, CAST(length(`{ids}`) AS LONG) DIV 4 - i * {capacity}) AS length,
                    crc32(substring(`{ids}`, CAST(i * {4 * capacity} + 1 AS INT), {4 * capacity})) AS ids_crc32))""")
    return df.select(key, F.explode(cut).alias("_piece")).select(key, "_piece.*")


def match_gaps(documents: np.ndarray, capacity: int) -> np.ndarray:
    """Best fit for ``documents[n]`` documents of each length n, longest first.

    Returns runs as rows (first rank, documents in each sequence, first
    sequence, offset): ranks count all documents from the longest down, and a
    run's sequences are neighbours with equal gaps.
    """
    gaps: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence, number of sequences
    runs, rank, sequences = [], 0, 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not open_runs[gap]:
                insort(gaps, gap)
            open_runs[gap].append((first, n))

    for length in np.flatnonzero(documents)[::-1].tolist():
        left = int(documents[length])
        while left:
            successor = bisect_left(gaps, length)
            if successor < len(gaps):
                gap = gaps[successor]
                first, n = open_runs[gap].pop()
                if not open_runs[gap]:
                    gaps.pop(successor)
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(gap // length, left)
            used = min(n, left // each)
            runs.append((rank, each, first, capacity - gap))
            rank += each * used
            left -= each * used
            leave(gap - each * length, first, used)
            leave(gap, first + used, n - used)
    return np.array(runs, np.int64).reshape(-1, 4)


@tables.working_columns("_length", "_part")
def pack(df: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is from 1 to ``capacity``.

    The sequences are filled without gaps from offset 0.  Which of several rows
    of one length gets which place is open.  Rows of another or no length take
    no place and get nulls; columns named as the new ones are replaced.  The
    driver gets at most ``capacity * PARTS`` counts.
    """
    df = df.drop("sequence_id", "offset")
    valid = F.col(length).between(1, capacity)
    parted = df.withColumns({
        "_length": F.when(valid, F.col(length)).otherwise(0).cast("long"),
        "_part": F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)),
    })
    counts = parted.groupBy("_length", "_part").count().toArrow()
    table = np.zeros((capacity + 1, PARTS), np.int64)
    table[counts["_length"].to_numpy(), counts["_part"].to_numpy()] = counts["count"].to_numpy()
    table[0] = 0
    runs = match_gaps(table.sum(1), capacity)
    longest_first = table[::-1].ravel()
    first_rank = (np.cumsum(longest_first) - longest_first).reshape(table.shape)[::-1]
    schema = StructType([*df.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = first_rank.copy()  # all rows of a class and part come to one task
        for batch in batches:
            *columns, lengths, part = batch.columns
            lengths = lengths.to_numpy()
            group = lengths * PARTS + part.to_numpy()
            order = np.argsort(group, kind="stable")
            kinds, first, n = np.unique(group[order], return_index=True, return_counts=True)
            rank = np.empty(len(group), np.int64)
            rank[order] = np.arange(len(group)) + np.repeat(following.ravel()[kinds] - first, n)
            following.reshape(-1)[kinds] += n
            out = lengths == 0
            if len(runs):
                at, each, sequence, offset = runs[np.searchsorted(runs[:, 0], rank, "right") - 1].T
                places = sequence + (rank - at) // each, offset + (rank - at) % each * lengths
            else:
                places = rank, rank
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(p, mask=out) for p in places)], names=schema.names)

    return parted.repartitionByRange("_length", "_part").mapInArrow(run, schema)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(tables.read(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame, capacity: int = 4096) -> DataFrame:
    """Encode documents, end each with id 1, cut those that are too long, and pack the pieces."""
    ids = token_ids.encode(documents, "text", ["doc_id"], token_ids.tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pack(tables.keep(pieces(ids, capacity), "pieces"), capacity)
