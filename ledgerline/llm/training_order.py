"""Write token sequences in training order: a keyed permutation gives every sequence its slot in fixed-stride shards."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import mixed, per_batch, saved
from ledgerline.llm.token_counts import MODEL, SPACE, WORDS
from ledgerline.session import scratch_path

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
MEMO_BYTES = 96 << 20
COMPRESSION_LEVEL = 6
RUN_SEQUENCES = 1024
ROUNDS = 4


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index below ``size``: a Feistel network over the next even power of two.

    Values that fall outside are sent through again until they are below ``size`` (cycle-walking), so slots are
    a permutation of the indexes.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(ROUNDS + 1))
    values = index.astype(np.uint64)
    walking = np.ones(len(values), bool)
    while walking.any():
        left, right = values[walking] >> half, values[walking] & mask
        for own in keys:
            left, right = right, left ^ (mixed(right + own) & mask)
        values[walking] = (left << half) | right
        walking = values >= size
    return values.astype(np.int64)


class Encoder(dict):
    """Token ids of whole texts as bytes; the dict remembers them word by word, as no piece of the model spans words."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.kind = np.dtype("<u2" if self.model.get_piece_size() <= 1 << 16 else "<u4")
        self.end = array(self.kind.char, [self.model.eos_id()]).tobytes()
        self.held = 0

    def __missing__(self, word: str) -> bytes:
        """The ids of a word with the space before it, which the model adds itself."""
        ids = self.model.encode(word[1:].replace(SPACE, " ")) if word != SPACE else [self.model.piece_to_id(SPACE)]
        encoded = self[word] = array(self.kind.char, ids).tobytes()
        self.held += 200 + 4 * len(word) + len(encoded)
        return encoded

    def text(self, text: str) -> bytes:
        """The ids of ``text`` and the end-of-text id."""
        if self.held > MEMO_BYTES:
            self.clear()
            self.held = 0
        words = WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join(map(self.__getitem__, words)) + self.end


def packed_sequences(documents: DataFrame, model: bytes, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Texts as token ids, packed end to end into sequences of ``length`` ids.

    A row holds a run of sequences: task and number name the first one, first_docs has the document of each
    one's first id, n_tokens its ids before padding, tokens all their little-endian ids, compressed. Each text
    ends with the end-of-text id. The texts of a task form one stream, and only its last sequence is padded,
    with that id. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
        task, number, stride = TaskContext.get().partitionId(), 0, length * encoder.kind.itemsize
        parts, ids, held = [], [], 0

        def row(stream: bytes) -> pa.RecordBatch:
            count = -(-len(stream) // stride)
            starts = np.arange(count) * stride
            begins = np.concatenate(([0], np.cumsum([len(own) for own in parts])[:-1]))
            owners = [ids[i] for i in np.searchsorted(begins, starts, "right") - 1]
            sizes = np.minimum(len(stream) - starts, stride) // encoder.kind.itemsize
            padding = encoder.end * (count * length - len(stream) // encoder.kind.itemsize)
            return pa.record_batch({"task": [task], "number": [number], "first_docs": pa.array([owners], pa.list_(pa.int64())),
                                    "n_tokens": pa.array([sizes.tolist()], pa.list_(pa.int64())),
                                    "tokens": pa.array([compress(stream + padding)], pa.binary())})

        for batch in batches:
            for text, doc in zip(batch.column("text"), batch.column("doc_id").to_pylist()):
                parts.append(encoder.text(text.as_py() or ""))
                ids.append(doc)
                held += len(parts[-1])
                if held >= RUN_SEQUENCES * stride:
                    stream = b"".join(parts)
                    cut = held - held % stride
                    yield row(stream[:cut])
                    number += cut // stride
                    parts, ids, held = [stream[cut:]], [doc], held - cut
        if held:
            yield row(b"".join(parts))

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "task long, number long, first_docs array<long>, n_tokens array<long>, tokens binary"))


def write_training_order(documents: DataFrame, model_path: str, path: str, key: int = 2024, length: int = SEQUENCE_TOKENS,
                         shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all texts as shards of token sequences under ``path``; returns an index with a row for each sequence.

    The index has slot, shard, byte_offset, first_doc and n_tokens. Shard k is the folder ``shard=k`` with one
    file: the sequences of the slots from ``k * shard_sequences`` on, each a fixed number of bytes, and a line
    feed at the end. A reader continues at any slot by seeking to its offset. The files are written by Spark's
    own writer, so they are complete or absent on any file system. An empty table writes no shard.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    stride = length * Encoder(model).kind.itemsize
    runs = saved(packed_sequences(documents, model, length), "sequences")
    counts = runs.groupBy("task").agg(F.sum(F.size("n_tokens")).alias("count")).orderBy("task").toPandas()
    firsts = (counts["count"].cumsum() - counts["count"]).to_numpy(np.int64)
    tasks, size = counts["task"].to_numpy(), int(counts["count"].sum())

    def slots(row: dict) -> np.ndarray:
        first = firsts[np.searchsorted(tasks, row["task"])] + row["number"]
        return permuted(first + np.arange(len(row["n_tokens"])), size, key)

    def deal(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        compress, expand = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress, zstandard.ZstdDecompressor().decompress
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            sequences, places = np.frombuffer(expand(row["tokens"]), np.uint8).reshape(-1, stride), slots(row)
            shards = places // shard_sequences
            chosen = [np.flatnonzero(shards == shard) for shard in np.unique(shards)]
            yield pa.record_batch({"shard": np.unique(shards), "slots": pa.array([places[own] for own in chosen], pa.list_(pa.int64())),
                                   "tokens": pa.array([compress(sequences[own].tobytes()) for own in chosen], pa.binary())})

    def assemble(table: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        sequences = np.frombuffer(b"".join(expand(own.as_py()) for own in table.column("tokens")), np.uint8).reshape(-1, stride)
        order = np.argsort(table.column("slots").combine_chunks().flatten().to_numpy())
        return pa.table({"shard": table.column("shard")[:1], "value": pa.array([sequences[order].tobytes()], pa.binary())})

    def index(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            yield pa.record_batch({"slot": slots(row), "first_doc": pa.array(row["first_docs"], pa.int64()),
                                   "n_tokens": pa.array(row["n_tokens"], pa.int64())})

    (runs.select("task", "number", "n_tokens", "tokens")
     .mapInArrow(per_batch(lambda: deal), "shard long, slots array<long>, tokens binary")
     .groupBy("shard").applyInArrow(assemble, "shard long, value binary").withColumn("value", F.col("value").cast("string"))
     .write.partitionBy("shard").option("compression", "none").text(path))
    return (runs.select("task", "number", "first_docs", "n_tokens")
            .mapInArrow(per_batch(lambda: index), "slot long, first_doc long, n_tokens long")
            .selectExpr("slot", f"slot div {shard_sequences} as shard", f"slot % {shard_sequences} * {stride} as byte_offset",
                        "first_doc", "n_tokens"))


def document_training_order(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Write the table ``documents`` in training order to the shared folder and return the index."""
    return write_training_order(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL),
                                scratch_path(spark, "training-order"))
