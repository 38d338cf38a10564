"""SentencePiece BPE encoding in linear time, and decoding.

For every prefix of a text, the last token of its encoding is unique: of all
tokens that end there, just one is compatible with the last token of the prefix
before it.  A table of those tokens, filled from left to right, gives the whole
encoding backwards from its end.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.corpus import read
from gridloss.llm.repeats import keyed, text_slices

SPACE = "▁"
_MOST = 300_000  # words and pairs remembered by a Python worker


class PieceModel:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.end = model.eos_id()
        count = range(model.get_piece_size())
        special = [i for i in count if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)]
        usual = {model.id_to_piece(i): i for i in sorted(set(count) - set(special))}
        self.ids = usual
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = {i: p.replace(SPACE, " ").encode() for p, i in usual.items()}
        self.pieces |= {i: bytes([b]) for b, i in enumerate(self.bytes)} | {self.end: b""}
        scores = sorted({model.get_score(i) for i in usual.values()}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        #: When a merge into this piece takes its turn; earlier is smaller.
        self.turn = {p: rank[model.get_score(i)] for p, i in usual.items() if len(p) > 1}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(usual, key=len):
            if len(piece) == 1 or self._halve(piece):
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # a text may be cut before a space if no piece has one after another character
        inner = any(SPACE in p.lstrip(SPACE) for p in usual)
        self.cut = re.compile(".+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[bytes, bytes, int]] = {}

    def _halve(self, piece: str) -> bool:
        """Note the last merge that makes ``piece``, if merging its characters leads there."""
        parts = list(piece)
        while len(parts) > 2:
            turns = [self.turn.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:], strict=False)]
            at = turns.index(min(turns))
            if turns[at] == 1 << 60:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        self.halves[piece] = (parts[0], parts[1])
        return True

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of both tokens leads back to just these two.

        Undoes the merges of both from the last to the first.  If the tokens that
        then face each other could merge before the merge just undone, they would have.
        """
        limit = 1 << 60
        while True:
            if self.turn.get(left + right, 1 << 60) < limit:
                return False
            a, b = self.turn.get(left, -1), self.turn.get(right, -1)
            if a == b == -1 or (left not in self.halves and right not in self.halves):
                return True
            if a > b:
                limit, left = a, self.halves[left][1]
            else:  # of equal merges the left one comes first, also before the right token's own
                limit, right = b + 1, self.halves[right][0]

    def tokens(self, text: str) -> list[str]:
        """The encoding of ``text`` (spaces already marked), a character without a piece as itself."""
        last: list[str] = [""] * len(text)
        pairs = self.pairs
        for end, piece in self.automaton.iter(text):
            if last[end]:
                continue
            before = end - len(piece)
            if before >= 0:
                pair = (last[before] or text[before], piece)
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= _MOST:
                        pairs.clear()
                    fits = pairs[pair] = self.compatible(*pair)
                if not fits:
                    continue
            last[end] = piece
        out, at = [], len(text) - 1
        while at >= 0:
            out.append(last[at] or text[at])
            at -= len(out[-1])
        return out[::-1]

    def _word(self, word: str) -> tuple[bytes, bytes, int]:
        ids: list[int] = []
        for token in self.tokens(word):
            found = self.ids.get(token)
            ids += [found] if found is not None else [self.bytes[b] for b in token.encode()]
        known = (" ".join(map(str, ids)).encode(), b"".join([self.pieces[i] for i in ids]), len(ids))
        if len(word) < 40:
            if len(self.words) >= _MOST:
                self.words.clear()
            self.words[word] = known
        return known

    def encode(self, text: str) -> tuple[bytes, bytes, int]:
        """Of the encoding with its end id: decimal ids joined by spaces, the decoded text in UTF-8, their number."""
        words = self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known = self.words
        found = [known.get(w) or self._word(w) for w in words]
        ids = b" ".join([*[f[0] for f in found], str(self.end).encode()])
        return ids, b"".join([f[1] for f in found])[1:], sum([f[2] for f in found]) + 1


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``model`` is a SentencePiece BPE file that all executors can open.  A null text
    is empty and has the end id alone.  Returns ``doc`` (the other columns),
    ``n_tokens``, ``ids`` (decimal, joined by spaces) and ``decoded``.
    """

    def encode(batches):
        pieces = piece_model(model)
        for part, texts in text_slices(batches):
            ids, decoded, counts = zip(*[pieces.encode(t.decode()) for t in texts], strict=True)
            columns = [pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column("doc"), *columns], ["doc", "n_tokens", "ids", "decoded"])

    rows = keyed(docs).select("doc", "text", "n_bytes")
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc {kind}, n_tokens long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = encode_documents(read(spark, root, "documents", "doc_id", "text"), model)
    return out.select(
        "doc.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
