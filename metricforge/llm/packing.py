"""Pack documents into as few training sequences as possible.

The pieces are dealt into groups that a task can hold, and each group is packed best-fit decreasing.
Dual-feasible functions give a lower bound of the sequences that a group needs; a group that reaches
it gives back only its emptiest sequence, the others all sequences with gaps. What was given back is
exchanged between groups and packed again, until the bound of the whole is reached or nothing is gained.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricforge.llm.session import free_name, saved, ship_package
from metricforge.llm.tokens import WordTokenizer

SEQUENCE_TOKENS = 4096
#: Ends each document.
END_ID = 1
#: Tokens and pieces that one task packs, on average.
GROUP_TOKENS, GROUP_PIECES = 1 << 25, 1 << 20
TOKENIZER_FILE = "word_bpe_49k.json"


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """The tokens of each document and its end, cut only where they exceed `size`.

    Returns the other columns of `docs` and, for each piece: piece, start, length, ids_crc32 and, unless
    `with_ids` is false, ids (unsigned little-endian 32-bit). NULL and empty texts have the end alone.
    Repeated rows have pieces of their own; columns of `docs` with these names are left out.
    """
    ship_package(docs.sparkSession)
    names = ["start", "length", "ids_crc32", "ids"][: 4 if with_ids else 3]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()][: len(names)]
    end = np.array([END_ID], np.uint32).tobytes()

    @F.arrow_udf("array<struct<start: long, length: long, ids_crc32: long" + (", ids: binary" * with_ids) + ">>")
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with WordTokenizer.of(tokenizer) as encoder:
            for column in texts:
                rows, ends = [], [0]
                for ids in encoder.encode(column):
                    ids += end
                    for at in range(0, len(ids), 4 * size):
                        part = ids[at : at + 4 * size]
                        rows.append((at // 4, len(part) // 4, zlib.crc32(part), part)[: len(names)])
                    ends.append(len(rows))
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                values = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    kept = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids_crc32", "ids", "_pieces")]
    # declared nondeterministic, or Spark would cut each text once more to see whether it has pieces
    cut_docs = docs.select(*[F.col(f"`{c}`") for c in kept], cut.asNondeterministic()(F.col(text)).alias("_pieces"))
    exploded = cut_docs.select(*[F.col(f"`{c}`") for c in kept], F.posexplode("_pieces").alias("piece", "_pieces"))
    return exploded.select(*[F.col(f"`{c}`") for c in kept], "piece", "_pieces.*")


def fewest_sequences(lengths: np.ndarray, counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> int:
    """A lower bound of the sequences that hold `counts[i]` pieces of `lengths[i]` tokens each.

    A dual-feasible function never maps pieces that fit together to more than 1 in all, so the sum over
    all pieces is a bound. Three families: the length itself; lengths rounded after multiplying by k;
    and large pieces counted as whole with small ones left out.
    """
    if not len(lengths):
        return 0
    best = -(-int(lengths @ counts) // size)
    for k in range(1, 32):
        scaled = lengths * (k + 1)
        value = np.where(scaled % size == 0, lengths * k, scaled // size * size)  # in units of 1 / (k * size)
        best = max(best, -(-int(value @ counts) // (k * size)))
    for small in np.unique(lengths[lengths <= size // 2]):
        value = np.where(lengths > size - small, size, np.where(lengths >= small, lengths, 0))
        best = max(best, -(-int(value @ counts) // size))
    return best


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the room left in each sequence: longest first, each where it fits most tightly."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a sequence has room for exactly r tokens
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            free = need + (fitting & -fitting).bit_length() - 1
            s = open_with[free].pop()
            if not open_with[free]:
                rooms ^= 1 << free
        else:
            free, s = size, len(room)
            room.append(size)
        sequence[i], offset[i] = s, size - free
        free -= need
        room[s] = free
        if free:
            open_with[free].append(s)
            rooms |= 1 << free
    return sequence, offset, np.array(room, np.int64)


def _pack_groups(pieces: DataFrame, groups: int, salt: int, size: int) -> DataFrame:
    """Deal the pieces (at, length) into groups and pack each; `open` marks pieces that another exchange may place better."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        held = pa.Table.from_batches(held)
        group, at, length = (held[c].to_numpy() for c in held.column_names)
        order = np.argsort(group, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if not len(own):
                continue
            sequence, offset, room = best_fit(length[own], size)
            done = len(room) == fewest_sequences(*np.unique(length[own], return_counts=True), size)
            # a group at its bound can only gain from the sequence with the most room, others from all that have room
            loose = (room > 0) & ((room == room.max()) | (not done))
            name = (salt << 56) + (int(group[own[0]]) << 28) + sequence
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (at[own], length[own], name, offset, loose[sequence])],
                ["at", "length", "sequence_id", "offset", "open"],
            )

    dealt = pieces.select((F.pmod(F.xxhash64("at", F.lit(salt)), F.lit(groups))).alias("group"), "at", "length")
    return dealt.repartition(groups, "group").mapInArrow(
        pack, "at long, length long, sequence_id long, offset long, open boolean"
    )


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """A sequence (any number) and an offset in it for each row (at, length), `at` being unique and `length` 1 to `size`."""
    ship_package(pieces.sparkSession)
    lengths = pieces.groupBy("length").agg(F.count("*").alias("n")).toPandas()  # `size` rows at most
    need = fewest_sequences(lengths["length"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64), size)
    groups_for = lambda tokens, rows: int(max(1, -(-tokens // GROUP_TOKENS), -(-rows // GROUP_PIECES)))
    groups = groups_for(int(lengths["length"] @ lengths["n"]), int(lengths["n"].sum()))
    packed = saved(_pack_groups(pieces, groups, 0, size))
    done: list[DataFrame] = []
    salt = 0
    while groups > 1:
        kind = F.count_distinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens"), F.count("*").alias("rows")
        used = {row["open"]: row for row in packed.groupBy("open").agg(*kind).collect()}
        loose = used.get(True)
        # each exchange has fewer groups, the last a single one; only what the groups gave back takes part
        if loose is None or sum(row["sequences"] for row in used.values()) <= need:
            break
        salt, groups = salt + 1, min(groups_for(loose["tokens"], loose["rows"]), groups - 1)
        again = saved(_pack_groups(packed.where("open"), groups, salt, size))
        sequences = again.agg(F.count_distinct("sequence_id")).first()[0]
        if sequences >= loose["sequences"]:
            break
        done.append(packed.where("NOT open"))
        need -= used[False]["sequences"] if False in used else 0
        packed = again
    for part in done:
        packed = packed.unionByName(part)
    return packed.select("at", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """`token_pieces` of `docs`, each with its sequence_id and its offset there; sequences have no gaps between pieces."""
    pieces = token_pieces(docs.drop("sequence_id", "offset"), tokenizer, text, size, with_ids)
    at = free_name(pieces, "at")
    pieces = saved(pieces.withColumn(at, F.monotonically_increasing_id()))
    places = pack_pieces(pieces.select(F.col(at).alias("at"), "length"), size).withColumnRenamed("at", at)
    return pieces.join(places, at).drop(at)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, by the tokenizer file in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_documents(docs, tokenizer, with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
