"""Token alignment against a plain count of overlapping tokens over whole texts."""

import hashlib
import json
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import alignment
from ledgerline.llm.alignment import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, PATHS)), reason="TOKENIZER_DIR is not set")
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


class Plain:
    """Both tokenizers over whole texts, and every pair of tokens compared by its byte range."""

    def __init__(self):
        with open(PATHS[0], encoding="utf-8") as file:
            self.a = Tokenizer.from_str(json.dumps(json.load(file) | {"added_tokens": []}))
        self.b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])

    def ranges(self, ids, parts):
        at, out = 0, []
        for i, part in zip(ids, parts):
            out.append((i, at, at + len(part)))
            at += len(part)
        return out

    def aligned(self, text):
        whole = (" " + text).encode()
        a = self.a.encode(" " + text, add_special_tokens=False)
        b = self.b.encode(text)
        b_parts = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, self.b.id_to_piece(i)) for i in b)]
        if b"".join(b_parts) != whole:
            return None
        # The byte-level vocabulary writes each byte as one character.
        a = self.ranges(a.ids, [self.a.id_to_token(i) for i in a.ids])
        b = self.ranges(b, b_parts)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [(",".join(str(x) for x, s, e in a if p < e <= q), ",".join(str(y) for y, s, e in b if p < e <= q))
                  for p, q in zip([0, *cuts], cuts)]
        return len(a), len(b), len(groups), links, ";".join("|".join(g) for g in groups)


def expected(texts):
    plain = Plain()
    aligned = [plain.aligned(text) if text else None for text in texts]
    counts = Counter(pair for own in aligned if own for pair in set(own[3]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for own in aligned:
        if own is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, n_groups, links, text = own
            yield (n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                   hashlib.sha256(text.encode()).hexdigest())


def test_long_blanks_and_other_merge_orders_are_read_too():
    with open(PATHS[0], encoding="utf-8") as a, open(PATHS[1], "rb") as b:
        byte_model, piece_model = a.read(), b.read()
    text = "a" + " \n" * 6000 + "é日 " * 30
    aligner, slow = (alignment.Aligner(byte_model, piece_model) for _ in range(2))
    slow.a.fast = None
    plain = Plain().aligned(text)
    assert aligner.text(text)[0] == slow.text(text)[0] == (*plain[:3], len(plain[3]), hashlib.sha256(plain[4].encode()).hexdigest())
    other = alignment.ByteTokens(json.dumps(json.loads(byte_model) | {"pre_tokenizer": {
        "type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True}}))
    assert other.fast is None and b"".join(other.bytes[i] for i in other("some text")) == b" some text"


@pytest.mark.parametrize("entries", [40, 1 << 21])
def test_alignment_equals_plain_count(spark, monkeypatch, entries):
    monkeypatch.setattr(alignment, "BLOCK_ENTRIES", entries)
    rng = random.Random(2)
    parts = ["the", "there", "in", "un", " ", " ", " ", "  ", "é", "日本語", "...", "\n", "\t", "00", "1234", "▁", "\x00",
             "<s>", "<|endoftext|>", "<0x41>", " ", "'s", "straße", "🙂", "zzxq"]
    texts = [None, "", " ", "a", "the the", "▁", "the " * 70, *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(150))]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(4, "the the", 2)]
    got = token_alignment(spark.createDataFrame(rows, "doc_id long, text string, n_docs int").repartition(3), *PATHS).collect()
    want = sorted((i, *own) for (i, _, _), own in zip(rows, expected([text for _, text, _ in rows])))
    assert sorted((r.doc_id, *[r[c] for c in COLUMNS]) for r in got) == want


def test_no_documents_and_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert token_alignment(docs.limit(0), *PATHS).count() == 0
    assert sorted((r.doc_id, r.n_links, r.groups_sha256) for r in token_alignment(docs, *PATHS).collect()) == [(1, 0, ""), (2, 0, "")]
