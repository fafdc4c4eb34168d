"""Token ids of whole texts, encoding each distinct word once.

Byte-pair tokenizers first cut a text into words and never merge across the
cuts.  :class:`TextEncoder` uses that: it splits texts at spaces and line breaks
where such a cut is certain, sends every distinct piece through the ``tokenizers``
library once, keeps the frequent ones, and puts the ids of each text together
from them.  Texts for which it is not (longer runs of white space, special strings) are encoded whole.  The ids are those of the library.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as Unicode defines it, for RE2.
SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

#: Bytes of text taken at once, which bounds the memory of one step.
SLICE_BYTES = 8 << 20

PIECES_A_CALL = 64


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, loaded once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``most`` bytes each, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


class TextEncoder:
    """Encodes columns of texts with one tokenizer file.

    ``cache_words`` bounds the pieces kept between calls; when it is full, the
    cache starts anew.
    """

    def __init__(self, path: str, cache_words: int = 800_000):
        self.tokenizer = load_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [token["content"] for token in spec.get("added_tokens", [])]
        kind = json.dumps([spec.get("normalizer"), spec.get("pre_tokenizer")])
        self.drops_space = '"invert": true' in kind
        self.keeps_space = '"use_regex": true' in kind and '"add_prefix_space": false' in kind and not spec.get("normalizer")
        self.cache_words = cache_words
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_whole`` for short pieces that hold no special string.

        Calls on very short texts are dear, so pieces go in joined by a
        special string, whose id then shows where each piece ends.
        """
        if not self.special:
            return self._encode_whole(pieces)
        mark, step = self.special[-1], PIECES_A_CALL
        ids, _ = self._encode_whole([mark.join(pieces[i : i + step]) + mark for i in range(0, len(pieces), step)])
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id(mark))
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Numbers of the pieces in the cache, after encoding the missing ones."""
        if len(self.places) + len(pieces) > self.cache_words:
            self._clear()
        places = self.places
        missing = list(dict.fromkeys(x for x in pieces if x not in places))
        if missing:
            ids, lengths = self._encode_pieces(missing)
            first = len(places)
            places.update(zip(missing, range(first, first + len(missing))))
            while len(self.ids) < self.used + len(ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while len(self.starts) < len(places):
                self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
                self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.starts[first : len(places)] = self.used + np.cumsum(lengths) - lengths
            self.lengths[first : len(places)] = lengths
            self.used += len(ids)
        return np.fromiter(map(places.__getitem__, pieces), np.int64, len(pieces))

    def _splittable(self, texts: pa.Array) -> np.ndarray:
        """Which texts may be cut before every space and line break."""
        if not (self.drops_space or self.keeps_space):
            return np.zeros(len(texts), bool)
        odd = np.zeros(len(texts), bool)
        if self.keeps_space:
            odd |= pc.match_substring_regex(texts, f"[{SPACE}][ \\n]([{SPACE}]|\\z)| \\n").to_numpy(zero_copy_only=False)
        for word in self.special:
            odd |= pc.match_substring(texts, word).to_numpy(zero_copy_only=False)
        return ~odd

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        simple = self._splittable(texts)
        counts = np.zeros(len(texts), np.int64)
        parts, order = [], []
        rest = np.flatnonzero(~simple)
        if len(rest):
            ids, lengths = self._encode_whole(texts.take(pa.array(rest)).to_pylist())
            counts[rest] = lengths
            parts.append(ids)
            order.append(rest)
        rows = np.flatnonzero(simple)
        if len(rows):
            lines = texts if len(rows) == len(texts) else texts.take(pa.array(rows))
            cut = pc.split_pattern(pc.replace_substring(lines, "\n", " " if self.drops_space else " \n"), " ")
            bounds = cut.offsets.to_numpy()
            words = cut.values.slice(bounds[0], bounds[-1] - bounds[0])
            bounds = bounds - bounds[0]
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy()
            if self.drops_space:
                places = self._places(coded.dictionary.to_pylist())[codes]
            else:
                heads = words.take(pa.array(bounds[:-1])).to_pylist()
                both = self._places([x if x[:1] == "\n" else " " + x for x in coded.dictionary.to_pylist()] + heads)
                places = both[: len(coded.dictionary)][codes]
                places[bounds[:-1]] = both[len(coded.dictionary) :]
            lengths = self.lengths[places]
            parts.append(self.ids[spans(self.starts[places], lengths)])
            ends = np.concatenate([[0], np.cumsum(lengths)])
            counts[rows] = ends[bounds[1:]] - ends[bounds[:-1]]
            order.append(rows)
        if len(parts) < 2:
            return (parts[0] if parts else np.zeros(0, np.uint32)), counts
        starts = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.uint32)
        for ids, where in zip(parts, order):
            out[spans(starts[where], counts[where])] = ids
        return out, counts


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python process."""
    return TextEncoder(path)


def append_id(ids: np.ndarray, counts: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Adds the id ``last`` at the end of every text."""
    return np.insert(ids, np.cumsum(counts), np.uint32(last)), counts + 1


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
