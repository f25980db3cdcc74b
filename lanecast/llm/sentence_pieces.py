"""Exact SentencePiece encoding of whole texts, by backtracking instead of a merge queue.

In merge-type (BPE) models a split into pieces is the library's own exactly when
every two neighbouring pieces, merged again from their characters, come out as
the same two pieces. The encoder therefore takes the longest piece at each place,
found by an Aho-Corasick automaton, as long as it agrees with the piece before.
Where none does, it marks the place as failed in a bit field and goes back one
piece, so no place is tried twice and the work grows with the text.

White space starts a piece and never ends one in most models, and characters such as
line ends are in no piece. Then the text falls into units (spaces and the word after
them) whose encodings are kept and reused.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.tables import documents

#: The sign that stands for a space in pieces.
SPACE = "▁"
#: Units up to so many characters are kept. Of so many, those not met again are then forgotten.
KEPT_LENGTH, KEPT_UNITS = 48, 250_000


def model_file(path: str | None = None) -> str:
    """The model to use: ``path``, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceBpe(dict):
    """Encoder and decoder of one merge-type model with byte fallback; as a dictionary, the ids of units."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(lib.get_piece_size())
        if any(map(lib.is_unused, ids)) or not any(map(lib.is_byte, ids)):
            raise ValueError(f"{path}: only models with byte fallback and without unused pieces can be encoded")
        self.ids = {lib.id_to_piece(i): i for i in ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        self.packed = {piece: np.uint32(i).astype("<u4").tobytes() for piece, i in self.ids.items()}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.agree = lru_cache(maxsize=300_000)(lambda a, b: self.merged(a + b) == [a, b])
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:  # some pieces can't come out of merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = lru_cache(maxsize=len(self.ids))(self.shorter_piece)
        spaces_lead = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        known = re.escape("".join(sorted({*"".join(self.ids)} - {SPACE})))
        self.units = re.compile(f"{SPACE}*[{known}]+|{SPACE}+|[^{SPACE}{known}]" if spaces_lead else "(?s).+").findall

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the merge rule itself: best score first, then the leftmost pair."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def shorter_piece(self, piece: str) -> str | None:
        """The next shorter piece that ``piece`` starts with; a single character always counts as one."""
        return next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.automaton), piece[0] if len(piece) > 1 else None)

    def pieces(self, text: str) -> list[str]:
        """The pieces of normalized ``text``, found by backtracking."""
        longest = list(text)
        for end, piece in self.automaton.iter(text):
            longest[end - len(piece) + 1] = piece  # longer ones end later
        failed = bytearray(len(text) // 8 + 1)
        out, at, piece = [], 0, longest[0] if text else None
        while at < len(text):
            while piece and (
                failed[(end := at + len(piece)) >> 3] >> (end & 7) & 1 or out and not self.agree(out[-1], piece)
            ):
                piece = self.shorter(piece)
            if piece:
                out.append(piece)
                at = end
                piece = longest[at] if at < len(text) else None
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= len(piece)
        return out

    def __missing__(self, unit: str) -> bytes:
        """Ids of a unit, as little-endian 32-bit integers. Characters without a piece become their bytes."""
        packed = self.older.get(unit)
        if packed is None:
            packed = b"".join([self.packed.get(piece) or self.bytes_of(piece) for piece in self.pieces(unit)])
        if len(unit) <= KEPT_LENGTH:
            if len(self) >= KEPT_UNITS:
                self.older = dict(self)
                self.clear()
            self[unit] = packed
        return packed

    def bytes_of(self, character: str) -> bytes:
        return np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in character.encode()], "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` between the begin and end ids."""
        ends = np.array([self.library.bos_id(), self.library.eos_id()], "<u4")
        inner = b"".join(map(self.__getitem__, self.units(self.library.normalize(text))))
        return np.concatenate([ends[:1], np.frombuffer(inner, "<u4"), ends[1:]])

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def load(path: str) -> PieceBpe:
    """The model at ``path``, read once per Python process."""
    return PieceBpe(path)


def piece_ids(text: Column | str, model: str) -> Column:
    """Ids of every text as an array, begin and end ids included. A null text counts as empty."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([load(model).encode(t).astype("int32") for t in texts])

    return ids(F.coalesce(text, F.lit("")))


def round_trip(text: Column | str, model: str) -> Column:
    """Struct of ``n_tokens`` and the SHA-256 of the ids and of the text that they decode to. A null text counts as empty."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = load(model), []
        for t in texts:
            ids = bpe.encode(t)
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(F.coalesce(text, F.lit("")))


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded into pieces and decoded again."""
    docs = documents(spark, folder, "doc_id", "text")
    return docs.select("doc_id", round_trip("text", model_file()).alias("_")).select("doc_id", "_.*")
