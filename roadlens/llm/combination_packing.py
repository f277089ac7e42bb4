"""Pack documents by combinations of few lengths that fill a window.

Lengths fall into classes, each a few tokens wide.  All combinations of up to
three classes that fill the window are listed, and non-negative least squares
finds how often to repeat each so that together they use up the documents of
every class.  The counts are rounded down and filled with whole documents.
What no combination takes is laid end to end and cut where a window ends.

Only the histogram and the combinations, both bounded by the number of
classes, are worked on in one place; documents are ranked, placed and cut by
Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from roadlens.llm import forced_boundaries, places, tables, token_ids


def combinations(units: int) -> list[tuple[int, ...]]:
    """All ways to fill ``units`` with one, two or three whole sizes, largest first."""
    two = [(a, units - a) for a in range(units - 1, (units - 1) // 2, -1)]
    three = [(a, b, units - a - b) for a in range(units - 2, 0, -1)
             for b in range(min(a, units - a - 1), 0, -1) if units - a - b <= b]
    return [(units,), *two, *three]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least squares of ``a @ x - b``, by active sets (Lawson and Hanson, 1974).

    Variables enter one at a time where the error falls fastest, and leave
    when they would turn negative.
    """
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        slope = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(slope.argmax())
        if slope[best] <= small:
            break
        free[best] = True
        while True:
            inside = np.flatnonzero(free)
            aim = np.linalg.lstsq(a[:, inside], b, rcond=None)[0]
            negative = aim <= 0
            if not negative.any():
                x[inside] = aim
                break
            now = x[inside]
            x[inside] = now + (now[negative] / (now[negative] - aim[negative])).min() * (aim - now)
            free[inside[negative & (x[inside] <= 1e-12 * max(1.0, x.max()))]] = False
            x[~free] = 0
    return x


def repeats(documents: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each combination, given the number of documents in each class from 1 on.

    Longer classes weigh more, as they hold more tokens.  No class is used
    more often than it has documents.
    """
    units = len(documents)
    choices, weight = combinations(units), np.arange(1, units + 1) / units
    uses = np.zeros((units, len(choices)))
    for column, sizes in enumerate(choices):
        for size in sizes:
            uses[size - 1, column] += 1
    total = max(1, int(documents.sum()))
    x = non_negative_least_squares(uses * weight[:, None], documents / total * weight) * total
    left, found = documents.astype(np.int64), []
    for column in np.argsort(-x, kind="stable")[:np.count_nonzero(x)].tolist():
        sizes = Counter(choices[column])
        times = min(int(x[column] + 1e-6), *(int(left[size - 1]) // n for size, n in sizes.items()))
        if times:
            found.append((choices[column], times))
            for size, n in sizes.items():
                left[size - 1] -= n * times
    return found


def _runs(chosen: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Which documents of a class go where: (class, first rank, end rank, first sequence, slot)."""
    used, sequence, found = Counter(), 0, []
    for sizes, times in chosen:
        for slot, size in enumerate(sizes):
            found.append((size, used[size], used[size] + times, sequence, slot))
            used[size] += times
        sequence += times
    return found


def plan(rows: DataFrame, window: int, grain: int) -> DataFrame:
    """Where to cut each document and where to put the pieces.

    ``rows`` has ``_row``, a different number for each document, and
    ``n_tokens``.  Returns ``_row``, ``start``, ``length``, ``sequence_id`` and
    ``offset`` for every piece; documents without tokens have none.
    """
    # Full windows come off the front of long documents; the rest is packed.
    rest = F.col("n_tokens") % window
    size = F.ceil(rest / grain).cast("int")
    sorted_rows = places.in_order(rows.select("_row", "n_tokens", rest.alias("rest"), size.alias("size")), "size", "_row")
    sizes = sorted_rows.groupBy("size").count().toArrow().to_pydict()
    documents = np.zeros(window // grain + 1, np.int64)
    documents[sizes["size"]] = sizes["count"]
    first_place = (np.cumsum(documents) - documents).tolist()
    chosen = repeats(documents[1:])
    n_chosen = sum(times for _, times in chosen)

    ranked = places.total_before(sorted_rows, F.lit(1).cast("long"), "_rank")
    ranked = ranked.withColumn("_rank", F.col("_rank") - F.element_at(F.array(*map(F.lit, first_place)), F.col("size") + 1))
    runs = rows.sparkSession.createDataFrame(
        _runs(chosen), "size int, first long, end long, sequence long, slot int")
    # A few runs for each class at most.
    here = (ranked["size"] == runs["size"]) & F.col("_rank").between(F.col("first"), F.col("end") - 1)
    placed = tables.keep(ranked.join(F.broadcast(runs), here, "left").select(
        "_place", "_row", "n_tokens", "rest", "slot", (F.col("sequence") + F.col("_rank") - F.col("first")).alias("sequence_id")), "placed")

    whole = placed.where("slot IS NOT NULL")
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    in_combinations = whole.select("_row", (F.col("n_tokens") - F.col("rest")).alias("start"), F.col("rest").alias("length"),
                                   "sequence_id", F.coalesce(F.sum("rest").over(earlier), F.lit(0)).alias("offset"))

    full = places.total_before(placed.where(F.col("n_tokens") >= window), F.expr(f"n_tokens DIV {window}"), "_before")
    full = full.select("_row", "_before", F.explode(F.expr(f"sequence(0L, n_tokens DIV {window} - 1)")).alias("_i"))
    full_windows = full.select("_row", (F.col("_i") * window).alias("start"), F.lit(window).cast("long").alias("length"),
                               (-1 - F.col("_before") - F.col("_i")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    others = placed.where("slot IS NULL AND rest > 0")
    stretched = end_to_end(places.total_before(others, F.col("rest"), "_from"), window)
    return in_combinations.unionByName(full_windows).unionByName(
        stretched.withColumn("sequence_id", F.col("sequence_id") + n_chosen))


def end_to_end(rows: DataFrame, window: int) -> DataFrame:
    """Cut documents that follow each other without gaps where a window ends.

    The last stretch, shorter than a window, is cut into powers of two, which
    need no padding.
    """
    total = rows.agg(F.coalesce(F.sum("rest"), F.lit(0))).first()[0]
    full, begins = total // window, [total // window * window]
    for bit in reversed(range(window.bit_length())):
        if total % window >> bit & 1:
            begins.append(begins[-1] + (1 << bit))
    begins = F.array(*[F.lit(x).cast("long") for x in begins])

    def window_of(token: Column) -> Column:
        last = full - 1 + F.size(F.filter(begins, lambda x: x <= token))
        return F.when(token < full * window, F.floor(token / window)).otherwise(last)

    def begin(number: Column) -> Column:
        return F.when(number < full, number * window).otherwise(F.get(begins, (number - full).cast("int")))

    end = F.col("_from") + F.col("rest")
    cut = rows.withColumn("sequence_id", F.explode(F.sequence(window_of(F.col("_from")), window_of(end - 1))))
    first = F.greatest("_from", begin(F.col("sequence_id")))
    return cut.select("_row", (F.col("n_tokens") - end + first).alias("start"),
                      (F.least(end, begin(F.col("sequence_id") + 1)) - first).alias("length"),
                      "sequence_id", (first - begin(F.col("sequence_id"))).alias("offset"))


def pack(df: DataFrame, window: int = 2048, grain: int = 8, ids: str = "ids", width: int = 4) -> DataFrame:
    """Put the tokens of every row into sequences of at most ``window`` tokens.

    ``ids`` has packed numbers of ``width`` bytes each.  Returns one row for
    each piece: the other columns of ``df``, ``doc_tokens``, ``start`` (the
    row's tokens before the piece), ``length``, ``sequence_id``, ``offset`` (its
    place there, without gaps from 0) and ``piece`` with the ids.  Columns of
    ``df`` with these names are replaced.  Each token lies in one piece.  Null
    or empty ids make no piece.  ``grain`` is the width of a length class: a
    sequence of whole documents has less than three times as much padding, and
    all others have none.
    """
    made = ["doc_tokens", "start", "length", "sequence_id", "offset", "piece"]
    row = F.struct(*[c for c in df.columns if c != ids and c not in made] or [F.lit(0).alias("_none")])
    rows = tables.keep(df.select(
        row.alias("row"), F.col(ids).alias("ids"), F.expr(f"length(`{ids}`) DIV {width}").cast("long").alias("n_tokens"),
        F.monotonically_increasing_id().alias("_row")), "token-ids")
    pieces = plan(rows.where("n_tokens > 0").select("_row", "n_tokens"), window, grain)
    cut = F.expr(f"substring(ids, CAST({width} * start + 1 AS INT), CAST({width} * length AS INT))")
    return rows.join(pieces, "_row").select(
        "row.*", F.col("n_tokens").alias("doc_tokens"), "start", "length", "sequence_id", "offset", cut.alias("piece"))


def short_ids(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``, two bytes each, for a byte-level vocabulary of fewer than 65,536 tokens.

    All ids are stored and dealt anew once, so half the width saves half of that.
    """
    encode = token_ids.batch_encoder(tokenizer_path, end_id, forced_boundaries.ByteEncoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            key, packed = batch.columns
            _, offsets, data = packed.buffers()
            offsets, short = np.frombuffer(offsets, np.int32) // 2, np.frombuffer(data, np.uint32).astype(np.uint16)
            ids = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(offsets), pa.py_buffer(short)])
            yield pa.RecordBatch.from_arrays([key, ids], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, documents.select("doc_id", F.lit(b"").alias("ids")).schema)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Put ``ids_crc32``, the checksum of 32-bit ids, in place of a ``piece`` of 16-bit ones."""
    schema = pieces.drop("piece").withColumn("ids_crc32", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, packed = batch.columns
            found = [crc32(np.frombuffer(ids.as_buffer(), np.uint16).astype("<u4")) for ids in packed]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.int64())], names=schema.names)

    return pieces.mapInArrow(run, schema)


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, each ended by id 1, into sequences of at most 2048 tokens."""
    ids = short_ids(tables.read(spark, data_dir, "documents"), token_ids.tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return with_checksums(pack(ids, width=2))
