"""Token ids of whole texts by a public vocabulary of the ``tokenizers`` library.

A byte-pair vocabulary never merges across the white space in front of a word.
Texts are therefore cut there into units, and each worker sends only units that
it has not met before through the library.  The ids equal those of encoding
each text in one call.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Units kept per worker before the table starts anew; about 170 bytes each.
MAX_UNITS = 800_000
# Characters that count as white space for the vocabularies' split patterns.
SPACES = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
TWO_SPACES = f"[{SPACES}][{SPACES}]"
ANY_SPACE = re.compile("[" + re.sub(r"\\x\{(\w+)\}", lambda m: f"\\u{m[1]:0>4}", SPACES) + "]")
SPACED_UNIT = re.compile(r"[ \t\n\r\f\v]*[^ \t\n\r\f\v]+|[ \t\n\r\f\v]+")
# A Latin letter and the mark or digit behind it: both vocabularies end a word there.
WORD_END = r"([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])([!-;?])"
# Units that cannot be encoded between marks: white space other than one leading
# blank, the mark's own character and what may be a special token.
ODD_UNIT = rf"^ ?$|\x01|<\||.[{SPACES}]|^[\t-\r\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{3000}}]"
LETTERS = "^ [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"
# Stands in front of a unit that no space precedes; never part of UTF-8.
BARE = b"\xff"


class TextEncoder:
    """Encodes texts with the vocabulary file ``path``."""

    def __init__(self, path: str, max_units: int = MAX_UNITS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies have ids for white space, those with word ends drop it.
        self.keeps_space = bool(self._ids(["\n"])[0])
        self.mark = "\n" if self.keeps_space else " \x01 "
        self.mark_id = self._ids([self.mark])[0][0]
        # Ids that begin a word behind a blank or, in vocabularies that drop it, end one.
        self.edges = np.zeros(1 << 16, bool)
        self.edges[[i for token, i in self.tokenizer.get_vocab().items() if (token[:1] == "\u0120" if self.keeps_space else token.endswith("</w>"))]] = True
        self.max_units = max_units
        self._clear()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _clear(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.begins = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def _learn(self, keys: pa.Array) -> None:
        """Encode new units: words together, as their tokens show where each begins
        or ends, other plain units between marks, and the rest alone."""
        bare = pc.or_(pc.starts_with(keys, BARE), pc.equal(keys, b"\n"))
        texts = pc.if_else(bare, keys, pc.binary_join_element_wise(pa.scalar(b" ", keys.type), keys, pa.scalar(b"", keys.type)))
        texts = pc.replace_substring(texts, BARE, b"").cast(pa.large_string())
        odd = pc.match_substring_regex(texts, ODD_UNIT)
        word = pc.and_not(pc.starts_with(texts, " ") if self.keeps_space else pc.match_substring_regex(texts, LETTERS), odd)
        plain = pc.invert(pc.or_(odd, word))
        ids, sizes = [self.ids], []
        words = texts.filter(word)
        for i in range(0, len(words), 20_000):
            got = np.array(self._ids(["".join(words[i : i + 20_000].to_pylist())])[0], np.uint16)
            edges = np.flatnonzero(self.edges[got])
            ids.append(got)
            sizes.append(np.diff(np.r_[edges, len(got)] if self.keeps_space else np.r_[-1, edges]))
        marked = texts.filter(plain)
        for i in range(0, len(marked), 20_000):
            got = np.array(self._ids([self.mark.join(marked[i : i + 20_000].to_pylist())])[0], np.uint16)
            at = np.flatnonzero(got == self.mark_id)
            ids.append(np.delete(got, at))
            sizes.append(np.diff(np.r_[-1, at, len(got)]) - 1)
        for got in self._ids(texts.filter(odd).to_pylist()):
            ids.append(np.array(got, np.uint16))
            sizes.append([len(got)])
        first = len(self.slots)
        ordered = pa.concat_arrays([keys.filter(chosen) for chosen in (word, plain, odd)])
        self.slots.update(zip(ordered.to_pylist(), range(first, first + len(keys))))
        self.ids = np.concatenate(ids)
        self.begins = np.r_[self.begins, self.begins[-1] + np.cumsum(np.concatenate(sizes))]
        assert len(self.begins) == len(self.slots) + 1

    def _units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The units of all texts in order, and the count of each text."""
        if not self.keeps_space:
            cut = pc.replace_substring(texts.cast(pa.large_binary()), b"\n", b" ")
            parts = pc.split_pattern(pc.replace_substring_regex(cut, WORD_END, rb"\1 \2"), b" ")
            return parts.flatten(), pc.list_value_length(parts).to_numpy(zero_copy_only=False)
        runs = pc.match_substring_regex(texts, TWO_SPACES)
        cut = pc.replace_substring(texts.cast(pa.large_binary()), b"\n", b" \n " + BARE)
        cut = pc.replace_substring_regex(cut, WORD_END, rb"\1 " + BARE + rb"\2")
        cut = pc.binary_join_element_wise(pa.scalar(BARE, pa.large_binary()), cut, pa.scalar(b"", pa.large_binary()))
        if not pc.any(runs).as_py():
            parts = pc.split_pattern(cut, b" ")
            return parts.flatten(), pc.list_value_length(parts).to_numpy(zero_copy_only=False)
        # White space in a row: cut in front of each run, where no token crosses.
        odd = runs.to_numpy(zero_copy_only=False)
        units, counts = [], []
        for i, text in enumerate(texts):
            if not odd[i]:
                found = pc.split_pattern(cut[i], b" ").values
            else:
                text = text.as_py()
                whole = not text.isascii() and ANY_SPACE.search(re.sub(r"[\t-\r ]", "", text))
                found = [text] if whole else SPACED_UNIT.findall(text)
                found = [u[1:].encode() if u[0] == " " and not ANY_SPACE.match(u, 1) and u != " " else BARE + u.encode() for u in found]
                found = pa.array(found, pa.large_binary())
            units.append(found)
            counts.append(len(found))
        return pa.concat_arrays(units), np.array(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another (null: none), and each text's count."""
        if len(self.slots) > self.max_units:
            self._clear()
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        units, counts = self._units(texts)
        distinct = units.dictionary_encode()
        keys = distinct.dictionary.to_pylist()
        slots = np.fromiter(map(self.slots.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            self._learn(distinct.dictionary.take(pa.array(new)))
            slots[new] = [self.slots[keys[i]] for i in new]
        at = slots[distinct.indices.to_numpy(zero_copy_only=False)]
        begins, sizes = self.begins[at], self.begins[at + 1] - self.begins[at]
        stops = np.zeros(len(at) + 1, np.int64)
        np.cumsum(sizes, out=stops[1:])
        where = np.repeat(begins - stops[:-1], sizes)
        where += np.arange(stops[-1])
        return self.ids[where], np.diff(stops[np.r_[0, np.cumsum(counts)]])


@lru_cache(maxsize=2)
def encoder(path: str, max_units: int = MAX_UNITS) -> TextEncoder:
    """One encoder per worker process and vocabulary."""
    return TextEncoder(path, max_units)
