"""Exact token counts of a byte-pair vocabulary by a finite-state transducer.

The tokens of a text's prefixes follow from bounded knowledge: the last token at each place
where a vocabulary piece could still begin. That knowledge is the state of a deterministic
transducer. Each transition carries the change of the token count, so counting needs no merges.
Transitions are compiled from the vocabulary when a text first takes them.

Texts are cut into chunks. A chunk's map takes the state at its start to the state at its end
and the tokens in between; maps compose associatively, so a prefix scan joins the chunks of a
text however they were cut. After a word boundary a map no longer depends on its entry state.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import per_batch

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
CHUNK_CHARACTERS = 1 << 16
MEMO_WORDS = 500_000
MEMO_TRANSITIONS = 1_000_000
NEVER = float("-inf")
MODEL = "piece_bpe_32k.model"


class Vocabulary(NamedTuple):
    """The mergeable pieces with their scores; characters outside them are written byte by byte."""

    scores: dict[str, float]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("pieces that span words are not supported")
        return cls(pieces)

    def separate(self, left: str, right: str) -> bool:
        """Whether merging ``left + right``, best score first and then leftmost, ends in these two tokens.

        With an empty ``left``: whether merging ``right`` ends in one token.
        """
        score, parts, border = self.scores.get, [*left, *right], len(left) - 1
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores:
            best = max(scores)
            at = scores.index(best)
            if best == NEVER:
                break
            if at == border:
                return False
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
        return len(parts) == 1 + bool(left)


class Transducer:
    """Counts tokens character by character; state 0 is a word boundary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.openings = {piece[:n] for piece in vocabulary.scores for n in range(1, len(piece))}
        self.follows = lru_cache(1 << 18)(vocabulary.separate)
        self._reset()

    def _reset(self) -> None:
        # A state: the text that may open a longer piece, and for each place in it, from the end
        # backwards, the last token before that place and the tokens counted since.
        start = ("", (("", 0),))
        self.states, self.numbers, self.moves = [start], {start: 0}, {}
        self.words: dict[str, int] = {}

    def trim(self) -> None:
        """Forget compiled transitions and counted words once they take much memory; call between texts only."""
        if len(self.moves) > MEMO_TRANSITIONS:
            self._reset()
        elif len(self.words) > MEMO_WORDS:
            self.words.clear()

    def _compile(self, state: int, character: str) -> tuple[int, int]:
        opening, places = self.states[state]
        scores, token = self.vocabulary.scores, opening + character
        length = len(opening)
        while length and not (token in scores and self.follows(places[length][0], token)):
            token, length = token[1:], length - 1
        since = places[length][1]
        size = 1 if token in scores else len(character.encode())
        emitted = size - since
        opening += character
        while opening and opening not in self.openings:
            opening = opening[1:]
        after = (opening, ((token, 0), *((last, n + emitted) for last, n in places[:len(opening)])))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.moves[state, character] = number, emitted
        return number, emitted

    def run(self, state: int, text: str) -> tuple[int, int]:
        """The state after ``text``, read from ``state``, and the tokens that it adds."""
        moves, tokens = self.moves, 0
        for character in text:
            state, emitted = moves.get((state, character)) or self._compile(state, character)
            tokens += emitted
        return state, tokens

    def count(self, word: str) -> int:
        """Tokens of a whole word."""
        tokens = self.words.get(word)
        if tokens is None:
            tokens = self.words[word] = self.run(0, word)[1]
        return tokens


class ChunkMap(NamedTuple):
    """What a chunk does to the state: ``head`` is read from the entry state.

    A chunk with a word boundary then adds ``tokens`` and ends in ``exit``, whatever the entry state was.
    """

    head: str
    exit: int | None = None
    tokens: int = 0

    @classmethod
    def of(cls, chunk: str, machine: Transducer) -> ChunkMap:
        first = chunk.find(SPACE)
        if first < 0 or chunk.startswith(SPACE) and not chunk.strip(SPACE):
            return cls(chunk)
        if first == 0:  # spaces may continue a run of spaces before the chunk
            first = chunk.find(SPACE, len(chunk) - len(chunk.lstrip(SPACE)))
            if first < 0:
                return cls(chunk)
        words = WORDS.findall(chunk, first)
        state, tokens = machine.run(0, words.pop())
        return cls(chunk[:first], state, tokens + sum(map(machine.count, words)))

    def then(self, after: ChunkMap, machine: Transducer) -> ChunkMap:
        """The map of both chunks one after the other."""
        if self.exit is None:
            return after._replace(head=self.head + after.head)
        # A word boundary between the chunks starts anew, as no piece spans words.
        state, tokens = machine.run(self.exit, after.head)
        return ChunkMap(self.head, state if after.exit is None else after.exit, self.tokens + tokens + after.tokens)


def prefix_scan(items: list, combine: Callable) -> list:
    """All prefixes of ``items`` combined by an associative ``combine``, in rounds of doubling reach."""
    reach = 1
    while reach < len(items):
        items = items[:reach] + [combine(items[i - reach], items[i]) for i in range(reach, len(items))]
        reach *= 2
    return items


def count_text(text: str, machine: Transducer, chunk: int = CHUNK_CHARACTERS) -> int:
    """Tokens of a whole text."""
    if not text:
        return 0
    text = SPACE + text.replace(" ", SPACE)
    if len(text) <= chunk:
        return sum(map(machine.count, WORDS.findall(text)))
    maps = [ChunkMap.of(text[i:i + chunk], machine) for i in range(0, len(text), chunk)]
    whole = prefix_scan([ChunkMap("", 0), *maps], lambda a, b: a.then(b, machine))[-1]
    return whole.tokens


_machines: dict[str, Transducer] = {}


def token_counts(documents: DataFrame, model_path: str, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Counts are those of the model's own library without begin, end or other added tokens. The
    model is read where the job starts, so executors need no copy of it. A null text counts as empty.
    """
    vocabulary = Vocabulary.read(model_path)

    def start():
        machine = _machines.get(model_path)
        if machine is None or machine.vocabulary != vocabulary:
            machine = _machines[model_path] = Transducer(vocabulary)

        def handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            counts = []
            for text in batch.column("text"):
                counts.append(count_text(text.as_py() or "", machine))
                machine.trim()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                   "n_tokens": pa.array(counts, pa.int64())})
        return handle

    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                             F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    kind = dict(texts.dtypes)["doc_id"]
    return (texts.mapInArrow(per_batch(start), f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of the table ``documents``, by default for the model in the folder ``TOKENIZER_DIR``."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
