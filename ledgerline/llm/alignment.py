"""How the tokens of two vocabularies line up over a corpus, scored through an inverted index of token pairs.

Each pair of token ids that overlap somewhere has a posting list: bitmaps over the documents of a block, stored as
their non-zero 64-bit words. One bitmap for each binary digit of the number of links in a document (a plane) keeps how
often the pair is linked there. The OR of a pair's planes is the set of documents that hold it; its set bits, added up
over the blocks, give the corpus-wide count. The postings then carry the counts back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.shared import saved

BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
BLOCK_DOCUMENTS = 1 << 16
BLOCK_ENTRIES = 1 << 21
DIGEST = "doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


# How byte-level vocabularies cut a text before they merge bytes: contractions, words, numbers, signs and white space.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = re.compile(r"\s{10000}")


class ByteTokens:
    """Token ids of a byte-level vocabulary, by the fast encoder where its merges are numbered in their order.

    The fast one can't read very long runs of white space; those texts go to the vocabulary's own library.
    """

    def __init__(self, model: str) -> None:
        rules = json.loads(model)
        self.library = Tokenizer.from_str(json.dumps(rules | {"added_tokens": []}))
        special = {token["id"] for token in rules["added_tokens"]}
        # A byte is written as the Latin-1 character of its number if that one prints; the others, in order, are
        # the characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = rules["model"]["vocab"]
        self.bytes = [b""] * (1 + max([*vocabulary.values(), *special]))
        for token, i in vocabulary.items():
            if i not in special:
                self.bytes[i] = bytes(byte_of[c] for c in token)
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in rules["model"]["merges"]]
        ordered = all(vocabulary.get(a + b) == i for i, (a, b) in enumerate(merges, 256))
        plain = rules["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, special_tokens={}, mergeable_ranks={
            own: i for i, own in enumerate(self.bytes) if own}) if ordered and plain and not rules["normalizer"] else None

    def __call__(self, text: str) -> np.ndarray:
        if self.fast is None or len(text) >= 10000 and LONG_BLANKS.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class Aligner:
    """Aligns the tokens of whole texts."""

    def __init__(self, byte_model: str, piece_model: bytes) -> None:
        self.a, self.b = ByteTokens(byte_model), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes = self.a.bytes, [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                                    for i, piece in pieces]
        self.lengths = [np.array([len(own) for own in parts]) for parts in self.bytes]
        # How an id is written inside a group and at the end of its side of the group.
        self.labels = [f"{i}{mark}".encode() for parts, end in zip(self.bytes, "|;") for i in range(len(parts)) for mark in (",", end)]

    def text(self, text: str | None) -> tuple[tuple[int, int, int, int, str], np.ndarray, np.ndarray]:
        """Token, group and link numbers of a text and a digest of its groups; its id pairs, and the links of each."""
        nothing = (0, 0, 0, 0, ""), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return nothing
        whole, ids = (" " + text).encode(), (self.a(" " + text), np.array(self.b.encode(text), np.int64))
        if any(b"".join(map(parts.__getitem__, own.tolist())) != whole for parts, own in zip(self.bytes, ids)):
            return nothing
        a, b = ids
        a_ends, b_ends = (np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids))
        # Between two successive ends lies one token of each side: these are the links.
        ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
        both = ends[1:] == ends[:-1]
        cuts, ends = ends[1:][both], ends[np.concatenate((~both, [True]))]
        pairs = a[np.searchsorted(a_ends, ends)] * len(self.bytes[1]) + b[np.searchsorted(b_ends, ends)]
        # A group lists its ids of A, then those of B.
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a + (cuts[a_group] == a_ends)
        written[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = (
            2 * (len(self.bytes[0]) + b) + (cuts[b_group] == b_ends))
        groups = b"".join(map(self.labels.__getitem__, written.tolist()))[:-1]
        return ((len(a), len(b), len(cuts), len(ends), hashlib.sha256(groups).hexdigest()), *np.unique(pairs, return_counts=True))


def _united(owner: np.ndarray, word: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmap words with the same owner and place joined by OR."""
    key = owner.astype(np.int64) << 16 | word
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    return key[first] >> 16, key[first] & 0xFFFF, np.bitwise_or.reduceat(bits[order], first)


def postings(pairs: np.ndarray, documents: np.ndarray, links: np.ndarray) -> dict[str, np.ndarray]:
    """Bitmap postings of a block: pairs and n_docs have an entry for each id pair, the others for each bitmap word.

    ``owner`` is the place of the word's pair in ``pairs``, ``word`` which 64 documents it covers.
    """
    distinct, owner = np.unique(pairs, return_inverse=True)
    word, bit = documents >> 6, np.uint64(1) << (documents & 63).astype(np.uint64)
    planes = []
    for plane in range(int(links.max(initial=0)).bit_length()):
        chosen = (links >> plane & 1).astype(bool)
        if chosen.any():
            own = _united(owner[chosen], word[chosen], bit[chosen])
            planes.append((*own, np.full(len(own[0]), plane)))
    if not planes:
        return {name: np.zeros(0, np.int64) for name in ("pairs", "n_docs", "owner", "word", "bits", "plane")}
    owner, word, bits, plane = map(np.concatenate, zip(*planes))
    holder, _, held = _united(owner, word, bits)
    return {"pairs": distinct, "n_docs": np.bincount(holder, np.bitwise_count(held), len(distinct)).astype(np.int64),
            "owner": owner, "word": word, "bits": bits, "plane": plane}


def summed_scores(block: dict[str, np.ndarray], scores: np.ndarray, n_documents: int) -> np.ndarray:
    """For each document of a block the scores of its links, added up; ``scores`` has a column of whole numbers for each pair."""
    sums = np.zeros((len(scores), n_documents), np.int64)
    for start in range(0, len(block["bits"]), 1 << 18):
        part = slice(start, start + (1 << 18))
        row, bit = np.nonzero(np.unpackbits(block["bits"][part].view(np.uint8), bitorder="little").reshape(-1, 64))
        document = (block["word"][part].astype(np.int64) << 6)[row] + bit
        for total, score in zip(sums, scores):
            np.add.at(total, document, (score[block["owner"][part]] << block["plane"][part].astype(np.int64))[row])
    return sums


_STORED = {"owner": np.uint32, "word": np.uint16, "bits": np.uint64, "plane": np.uint8}


def indexed_blocks(documents: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """One row per block of documents: their digests, the id pairs with their document counts, and the postings."""
    kind = dict(documents.dtypes)["doc_id"]
    digest = DIGEST.format(kind=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task, number = Aligner(byte_model, piece_model), TaskContext.get().partitionId(), 0
        digests, found, entries = [], [], 0

        def block() -> pa.RecordBatch:
            pairs, links = (np.concatenate([own[i] for own in found]) for i in (0, 1))
            own = postings(pairs, np.repeat(np.arange(len(found)), [len(own[0]) for own in found]), links)
            ids, rest = pa.concat_arrays([own[0] for own in digests]), list(zip(*(own[1] for own in digests)))
            columns = {"doc_id": ids, **{name: pa.array(values) for name, values in
                                         zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), rest)}}
            rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
            return pa.record_batch({
                "block": [task << 32 | number], "documents": pa.ListArray.from_arrays([0, len(rows)], rows),
                **{name: pa.array([own[name]], pa.list_(pa.int64())) for name in ("pairs", "n_docs")},
                **{name: pa.array([own[name].astype(to).tobytes()], pa.binary()) for name, to in _STORED.items()}})

        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                sizes, *own = aligner.text(text.as_py())
                digests.append((batch.column("doc_id").slice(i, 1), sizes))
                found.append(own)
                entries += len(own[0])
                if entries >= BLOCK_ENTRIES or len(found) == BLOCK_DOCUMENTS:
                    yield block()
                    digests, found, entries, number = [], [], 0, number + 1
        if found:
            yield block()

    return documents.select("doc_id", "text").mapInArrow(
        run, f"block long, documents array<struct<{digest.replace(' ', ':').replace(',:', ',')}>>, pairs array<long>, "
             "n_docs array<long>, owner binary, word binary, bits binary, plane binary")


def token_alignment(documents: DataFrame, byte_model_path: str, piece_model_path: str) -> DataFrame:
    """One row per document that says how its tokens of a byte-level vocabulary (A) and a piece vocabulary (B) line up.

    Both read a blank and the text, A as it is, B by adding the blank itself; strings of special tokens are plain text.
    n_a and n_b count the tokens, n_groups the parts between places where tokens of both end, n_links the pairs of
    tokens that share bytes. A pair of ids counts as many documents as hold it linked in the whole table: n_best is the
    number of links whose pair has the highest count of all pairs with its A id, count_sum the sum of the links' counts.
    groups_sha256 is the digest of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or not given back exactly by its tokens has zeros and an empty digest. Repeated rows
    count as documents of their own. Memory is bounded by a block of documents or, if longer, by the longest text.
    """
    with open(byte_model_path, encoding="utf-8") as file:
        byte_model = file.read()
    with open(piece_model_path, "rb") as file:
        piece_model = file.read()
    width = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    blocks = saved(indexed_blocks(documents, byte_model, piece_model), "alignment")
    held = (blocks.select(F.col("block").alias("holder"), F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("place", "own"))
            .select("holder", "place", F.col("own.pairs").alias("pair"), F.col("own.n_docs").alias("n_docs")))
    counts = held.groupBy("pair").agg(F.sum("n_docs").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.expr(f"pair div {width}")))
    scores = held.drop("n_docs").join(counts.withColumn("best", (F.col("count") == highest).cast("long")), "pair")

    def score(block: pa.Table, scores: pa.Table) -> pa.Table:
        scores = scores.sort_by("place")
        row = {name: np.frombuffer(block.column(name)[0].as_py(), kind) for name, kind in _STORED.items()}
        rows = block.column("documents").combine_chunks().flatten()
        sums = summed_scores(row, np.array([scores.column(name).to_numpy() for name in ("best", "count")]), len(rows))
        return pa.table([*rows.flatten(), *sums], names=[*(field.name for field in rows.type), "n_best", "count_sum"])

    return (blocks.drop("pairs", "n_docs").groupBy("block").cogroup(scores.drop("pair").groupBy("holder"))
            .applyInArrow(score, DIGEST.format(kind=dict(documents.dtypes)["doc_id"]) + ", n_best long, count_sum long"))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token alignment of the table ``documents`` for the models in the folder ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, BYTE_MODEL),
                           os.path.join(folder, PIECE_MODEL))
