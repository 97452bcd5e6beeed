"""Piece ids of whole texts by a public vocabulary of the ``sentencepiece`` library.

No piece of such a vocabulary reaches over a blank into the next word or over a
line feed.  Texts are cut there, and each worker sends only words that it has not
met before through the library.  The ids equal those of encoding each text in
one call.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talentlake.llm.tokens import BARE

BLANK = "▁"


class PieceEncoder:
    """Encodes texts with the vocabulary file ``path``."""

    def __init__(self, path: str, max_units: int):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # Only with such a vocabulary may texts be cut into words.
        self.cuts = not any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.pieces)
        self.max_units = max_units
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.begins = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def token_bytes(self) -> list[bytes]:
        """What each id stands for in a text."""
        return [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(self.pieces)]

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(texts, num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

    def _learn(self, keys: list[bytes]) -> None:
        """Encode new words.  Those behind a line feed have no blank in front:
        they are encoded with the line feed, whose two pieces are left out."""
        bare = np.array([k[:1] == BARE or k == b"\n" for k in keys])
        ids, sizes = self._whole(["\n" + k[1:].decode() if k[:1] == BARE else k.decode() for k in keys])
        skipped = np.where(bare, 2, 0) - np.array([k == b"\n" for k in keys])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = ids[np.arange(len(ids)) - first >= np.repeat(skipped, sizes)]
        self.slots.update(zip(keys, range(len(self.slots), len(self.slots) + len(keys))))
        self.ids = np.r_[self.ids, ids]
        self.begins = np.r_[self.begins, self.begins[-1] + np.cumsum(sizes - skipped)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's count."""
        if len(self.slots) > self.max_units:
            self._clear()
        parts = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_binary()), b"\n", b" \n " + BARE), b" ")
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(texts)), counts)
        units = parts.flatten()
        # Blanks in a row, or at an end, can be one piece: such texts stay whole.
        whole = np.full(len(texts), not self.cuts)
        whole[owner[pc.equal(pc.binary_length(units), 0).to_numpy(zero_copy_only=False)]] = True
        cut = ~whole[owner]
        distinct = units.filter(pa.array(cut)).dictionary_encode()
        keys = distinct.dictionary.to_pylist()
        new = [k for k in keys if k not in self.slots]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))
        at = slots[distinct.indices.to_numpy(zero_copy_only=False)]
        sizes = self.begins[at + 1] - self.begins[at]
        ids = self.ids[spread(self.begins[at], sizes)]
        if not whole.any():
            return ids, np.bincount(owner, sizes, len(texts)).astype(np.int64)
        others, other_sizes = self._whole(texts.filter(pa.array(whole)).to_pylist())
        totals = np.bincount(owner[cut], sizes, len(texts)).astype(np.int64)
        totals[whole] = other_sizes
        out, own = np.empty(int(totals.sum()), np.int32), np.repeat(whole, totals)
        out[own], out[~own] = others, ids
        return out, totals


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its size, one after another."""
    stops = np.cumsum(sizes)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(begins - stops + sizes, sizes)
