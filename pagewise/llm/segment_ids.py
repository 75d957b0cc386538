"""Token ids of whole texts, computed once per distinct piece of text.

A tokenizer with word ends never merges over white space, nor between an ASCII
letter and other ASCII characters except the apostrophe of contractions.  Texts
are cut there, each distinct segment is encoded once, and the ids are put
together again.  The result is what the library gives for the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pagewise.llm.words import IS_SPACE, LOWER_ASCII, byte_set

#: Distinct segments remembered by a task before it starts afresh.
REMEMBERED = 400_000

IS_LETTER = byte_set([*range(0x41, 0x5B), *range(0x61, 0x7B)])
IS_MARK = byte_set(c for c in range(0x21, 0x7F) if not chr(c).isalpha() and c != 0x27)

#: Words of Latin letters without combining marks, which normalising only lower-cases.
PLAIN = re.compile("[a-zß-öø-ÿÀ-ÖØ-Þ]+")

_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
#: Byte-level models write a byte as itself if printable, else as the next character from 256 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class SegmentTokenizer:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, segment: str) -> bytes:
        if PLAIN.fullmatch(segment):
            if not segment.isascii():
                segment = segment.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [token.id for token in self.model.tokenize(segment)]
        else:
            ids = self.tokenizer.encode(segment, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode_run(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each row of a run of texts, in order."""
        raw = data.tobytes()
        whole = {}  # a text that holds a special token is encoded in one go
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                row = int(np.searchsorted(bounds, at, side="right")) - 1
                whole[row] = None
                at = raw.find(token, at + 1)
        for row in whole:
            text = raw[bounds[row] : bounds[row + 1]].decode()
            whole[row] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

        lower = LOWER_ASCII[data]
        inside = ~IS_SPACE[lower]
        letter, mark = IS_LETTER[lower], IS_MARK[lower]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
        heads = bounds[:-1][bounds[:-1] < len(data)]
        begins[heads] = inside[heads]
        kept = np.cumsum(inside)
        starts = np.flatnonzero(begins)
        offsets = np.append(kept[starts] - 1, kept[-1] if len(kept) else 0).astype(np.int64)
        segments = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(lower[inside])).dictionary_encode()

        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, parts = self.known, []
        for segment in segments.dictionary.to_pylist():
            ids = known.get(segment)
            if ids is None:
                ids = known[segment] = self._encode(segment)
            parts.append(ids)
        flat = np.frombuffer(b"".join(parts), dtype=np.uint32)
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        codes = segments.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        source = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - lengths), lengths)
        ids = flat[source + np.arange(len(source))]
        at = np.append(0, ends)[np.searchsorted(starts, bounds)]
        for row in range(len(bounds) - 1):
            yield whole[row] if row in whole else ids[at[row] : at[row + 1]]
