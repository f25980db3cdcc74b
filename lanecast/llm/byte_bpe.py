"""Byte-level BPE over whole texts: encode, decode, and join separately encoded halves exactly.

The vocabulary is read from a ``tokenizers`` JSON file, and ids equal those of
that library. A long text is encoded in halves. Where a single space between
two visible characters is near the middle, the cut goes there: such a space
always starts a new pre-token, so the ids are simply put together. Elsewhere a
growing window around the join is encoded again until its first and last token
agree with both halves. A BPE encoding is right exactly when every pair of
neighbouring tokens is, so the joined ids are those of the whole.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

#: The split pattern of this vocabulary family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that starts a pre-token whatever stands around it.
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: How far from the middle a place to cut is looked for, in code points.
NEAR = 256


def _byte_of_symbol() -> dict[str, int]:
    """Printable bytes stand for themselves in the vocabulary file, the others for code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = _byte_of_symbol()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"].items()
        ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in vocabulary if t not in self.special}
        self.greatest = max([*ranks.values(), *self.special.values()])
        self._allowed = set(self.special)
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` in one go, as unsigned 32-bit integers."""
        return self._bpe.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())

    def encode_in_halves(self, text: str, longest: int) -> np.ndarray:
        """Ids of ``text``, never encoding more than about ``longest`` code points at once."""
        parts = pieces(text, longest, self.special)
        return self.join_all([(self.encode(part), glued) for part, glued in parts])

    def join_all(self, parts: list[tuple[np.ndarray, bool]]) -> np.ndarray:
        """Ids of the whole from those of its pieces in order, joined pairwise as a tree."""
        while len(parts) > 1:
            pairs = [
                (self.join(a, b) if glued else np.concatenate([a, b]), first)
                for (a, first), (b, glued) in zip(parts[::2], parts[1::2], strict=False)
            ]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0][0]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the whole from those of two halves that were cut inside a pre-token."""
        reach = 4
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            try:
                window = self._bpe.decode_bytes([*left[a:].tolist(), *right[:b].tolist()]).decode("utf-8")
            except UnicodeDecodeError:  # a token ends inside a character
                window = None
            if window is not None:
                again = self.encode(window)
                if (a == 0 or again[0] == left[a]) and (b == len(right) or again[-1] == right[b - 1]):
                    return np.concatenate([left[:a], again, right[b:]])
            reach *= 2

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return self._bpe.decode_bytes(ids.tolist()).decode("utf-8", "replace")


def _kind(c: str) -> str:
    return "letter" if c.isalpha() else "space" if c.isspace() else "number" if c.isnumeric() else "other"


def cut_near(text: str, middle: int) -> tuple[int, bool]:
    """A place near ``middle`` where ``text`` may be cut, and whether the cut lies inside a pre-token.

    Best is a safe space. Otherwise the cut goes between two letters or two
    digits, away from white space and apostrophes, whose splits depend on what
    follows. 0 when there is no such place.
    """
    low = max(1, middle - NEAR)
    if m := SAFE_SPACE.search(text, low, min(len(text), middle + NEAR)):
        return m.start(), False
    for i in range(max(4, low), min(len(text) - 4, middle + NEAR)):
        near = text[i - 4 : i + 4]
        if "'" not in near and (k := _kind(text[i])) in ("letter", "number") and all(_kind(c) == k for c in near):
            return i, True
    return 0, False


def pieces(text: str, longest: int, special=()) -> list[tuple[str, bool]]:
    """``text`` halved until no piece is longer than ``longest``, each with whether it is glued to the one before.

    A text that holds the name of a special token is only cut at safe spaces.
    """
    out, rest = [], [(text, False)]
    while rest:
        part, glued = rest.pop()
        cut, inside = cut_near(part, len(part) // 2) if len(part) > longest else (0, False)
        if not cut or inside and any(t in part for t in special):
            out.append((part, glued))
        else:
            rest += [(part[cut:], inside), (part[:cut], glued)]
    return out


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once per Python process."""
    return ByteBpe(path)
