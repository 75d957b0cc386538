"""Counting the tokens of whole texts with a finite-state transducer compiled from merge ranks.

The tokenizer is a byte-pair model: its tokens are pieces of a vocabulary, made
by merging neighbours, best rank first.  Two facts turn it into an automaton:

* A row of pieces is the tokenisation of its text exactly if every two neighbours
  in it are the tokenisation of theirs.  So the last token of a text follows from
  the last tokens of its beginnings, and only as many of these matter as a piece
  is long.  `MergeTransducer` has these as its states.  Its transitions read one
  character and are annotated with the tokens they emit: one more, or fewer if the
  character lets earlier tokens merge.  They are compiled when first needed, as
  most of the possible states never occur.
* Where two neighbouring characters stand together in no piece, no merge can ever
  cross.  Every text falls apart there into segments, which are counted alone.

A text is read in chunks, cut anywhere.  The state map of a chunk keeps the
unfinished segments at its two ends and the tokens emitted between them.  Maps
compose associatively, so a prefix scan in doubling steps joins the chunks of a
long text.  The model puts a space in front of a text.

Counts equal those of the library for the whole text, without begin, end or
added special tokens.  A null text counts as empty: no bytes and no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.words import text_runs

RUN_BYTES = 4 << 20
CHUNK_BYTES = 1 << 16
#: Segments, and transitions, remembered by a Python worker before it starts afresh.
REMEMBERED = 500_000
SPACE_MARK = "▁"


class ChunkMap(NamedTuple):
    """What a chunk does: an unfinished segment at each end, and the tokens emitted between them.

    A chunk that no segment border cuts has no `tail`.
    """

    head: bytes
    count: int
    tail: bytes | None


class MergeTransducer:
    """Reads characters and counts tokens, given the rank of every piece (the lowest merges first).

    A state is the end of the text that may still become the beginning of a longer piece, and for each
    place in it the last token of the text up to there, with the tokens emitted up to there less those so far.
    """

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.beginnings = {piece[:i] for piece in ranks for i in range(1, len(piece))}
        self.merged: dict[str, list[tuple[float, str, str]] | None] = {}
        self._restart()

    def _restart(self) -> None:
        start = ("", (("", 0),))
        self.states, self.numbers = [start], {start: 0}
        self.transitions: list[dict[str, tuple[int, int]]] = [{}]
        self.compiled = 0

    def merging(self, token: str) -> list[tuple[float, str, str]] | None:
        """How the characters of `token` merge into it: before each merge, its rank and the first and last part.

        The last entry is the token itself, with no merge to come.  None if they merge into something else.
        """
        if token not in self.merged:
            parts, steps = list(token), []
            while len(parts) > 1:
                merges = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                best = min(merges)
                if best == np.inf:
                    break
                steps.append((best, parts[0], parts[-1]))
                at = merges.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.merged[token] = [*steps, (np.inf, token, token)] if len(parts) == 1 else None
        return self.merged[token]

    def stay_apart(self, one: str, two: str) -> bool:
        """Whether the characters of both merge into exactly these two tokens; `one` may be empty.

        Each token merges as it does alone, until a merge across the border has the best rank.  Of equal
        ranks the leftmost merges first.
        """
        left, right = self.merging(one) if one else [(np.inf, "", "")], self.merging(two)
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (before, _, last), (after, first, _) = left[i], right[j]
            across = self.ranks.get(last + first, np.inf) if one else np.inf
            if across < before and across <= after:
                return False
            if before == after == np.inf:
                return True
            if before <= after:
                i += 1
            else:
                j += 1

    def _compile(self, state: int, character: str) -> tuple[int, int]:
        """The next state and the tokens emitted on the way."""
        self.compiled += 1
        if character not in self.ranks:
            return 0, len(character.encode())  # a token for each byte, which nothing merges with
        ending, places = self.states[state]
        text = ending + character
        for begin, (last, before) in enumerate(places):
            token = text[begin:]
            if token in self.ranks and self.stay_apart(last, token):
                break
        emitted = before + 1
        begin = next(i for i in range(len(text) + 1) if i == len(text) or text[i:] in self.beginnings)
        found = (text[begin:], (*((t, n - emitted) for t, n in places[begin:]), (token, 0)))
        number = self.numbers.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
            self.transitions.append({})
        return number, emitted

    def count(self, text: str) -> int:
        if self.compiled > REMEMBERED:
            self._restart()
        state, total, transitions = 0, 0, self.transitions
        for character in text:
            step = transitions[state].get(character)
            if step is None:
                step = transitions[state][character] = self._compile(state, character)
            state = step[0]
            total += step[1]
        return total


class CountingTransducer:
    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        sample = "ﬁ ①  x́ "
        if model.normalize(sample).replace(SPACE_MARK, " ").strip(" ") != sample.strip(" "):
            raise ValueError("the model rewrites texts before it splits them; only models that leave them alone fit")
        pieces = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ranks = {model.id_to_piece(i).replace(SPACE_MARK, " "): -model.get_score(i) for i in pieces}
        self.merges = MergeTransducer(ranks)
        self.joined = self._neighbours(ranks)
        self.inside: dict[bytes, int] = {}

    @staticmethod
    def _neighbours(pieces) -> np.ndarray:
        """True at the byte pairs that stand together in some piece, or inside a character."""
        joined = np.zeros((256, 256), dtype=bool)
        joined[:, 0x80:0xC0] = True
        for text in pieces:
            piece = np.frombuffer(text.encode(), dtype=np.uint8)
            joined[piece[:-1], piece[1:]] = True
        return joined

    def emitted(self, segments: list[bytes]) -> list[int]:
        """Tokens emitted by `segments` inside a text."""
        known = self.inside
        if len(known) > REMEMBERED:
            known.clear()
        for segment in segments:
            if segment not in known:
                known[segment] = self.merges.count(segment.decode())
        return [known[s] for s in segments]

    def chunk_maps(self, data: np.ndarray, bounds: np.ndarray) -> list[ChunkMap]:
        """The state map of each chunk; `bounds` cut `data` into chunks that aren't empty."""
        border = np.zeros(len(data), dtype=bool)
        border[1:] = ~self.joined[data[:-1], data[1:]]
        border[bounds[:-1]] = True
        starts = np.append(np.flatnonzero(border), len(data))
        segments = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        counts = np.array(self.emitted(segments.dictionary.to_pylist()), dtype=np.int64)
        total = np.append(0, np.cumsum(counts[segments.indices.to_numpy()]))
        first = np.searchsorted(starts, bounds)
        raw, at = data.tobytes(), starts.tolist()
        maps = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a == 1:
                maps.append(ChunkMap(raw[at[a] : at[b]], 0, None))
            else:
                maps.append(ChunkMap(raw[at[a] : at[a + 1]], int(total[b - 1] - total[a + 1]), raw[at[b - 1] : at[b]]))
        return maps

    def compose(self, one: ChunkMap, two: ChunkMap) -> ChunkMap:
        """The state map of `one` followed by `two`."""
        left = [one.head] if one.tail is None else [one.head, one.tail]
        right = [two.head] if two.tail is None else [two.head, two.tail]
        if self.joined[left[-1][-1], right[0][0]]:
            segments = [*left[:-1], left[-1] + right[0], *right[1:]]
        else:
            segments = left + right
        count = one.count + two.count + sum(self.emitted(segments[1:-1]))
        return ChunkMap(segments[0], count, segments[-1] if len(segments) > 1 else None)

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """Inclusive prefix scan: entry i is the map of chunks 0 to i together."""
        step = 1
        while step < len(maps):
            maps = maps[:step] + [self.compose(a, b) for a, b in zip(maps, maps[step:])]
            step *= 2
        return maps

    def finish(self, maps: list[ChunkMap]) -> list[int]:
        """Tokens of whole texts, given the map of each."""
        heads = self.emitted([b" " + m.head for m in maps])
        tails = iter(self.emitted([m.tail for m in maps if m.tail is not None]))
        return [head + m.count + (next(tails) if m.tail is not None else 0) for head, m in zip(heads, maps)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text of an Arrow column."""
        result = np.zeros(len(texts), dtype=np.int64)
        texts = pc.replace_substring(texts.cast(pa.large_string()), SPACE_MARK, " ")
        for first, data, bounds in text_runs(texts, RUN_BYTES):
            rows = np.flatnonzero(np.diff(bounds))
            if not len(rows):
                continue
            edges, chunks = [], []
            for a, b in zip(bounds[rows].tolist(), bounds[rows + 1].tolist()):
                cuts = [a]
                while b - cuts[-1] > CHUNK_BYTES:
                    cut = cuts[-1] + CHUNK_BYTES
                    while 0x80 <= data[cut] < 0xC0:
                        cut -= 1
                    cuts.append(cut)
                edges += cuts
                chunks.append(len(cuts))
            maps = iter(self.chunk_maps(data, np.array([*edges, len(data)])))
            whole = [self.scan([next(maps) for _ in range(n)])[-1] for n in chunks]
            result[first + rows] = self.finish(whole)
        return result


@lru_cache(maxsize=2)
def compiled(model_path: str) -> CountingTransducer:
    """The transducer of a model, kept by a Python worker from task to task."""
    return CountingTransducer(model_path)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether it has more than `limit` tokens.

    `model_path` is a sentencepiece byte-pair model that every executor can read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model_path)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            tokens = transducer.count(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
