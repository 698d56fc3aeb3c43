"""A word-level suffix automaton that tracks the earliest document containing each substring."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

_SEPARATOR = 0


@dataclass
class SuffixAutomaton:
    """Accepts every contiguous word sequence in the indexed passages. State 0 is the empty string.

    A state represents substrings with the same end positions: ``length`` is the length of the longest, ``link`` is
    the suffix link, and ``first`` is the earliest document that contains them. ``numbers`` maps words to token ids,
    and ``edges`` holds each state's transitions from token id to next state.
    """

    numbers: dict[bytes, int] = field(default_factory=dict)
    edges: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    first: list[int] = field(default_factory=lambda: [0])

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> SuffixAutomaton:
        """Build an automaton from (doc_id, text) pairs in linear time. Matches never cross passage boundaries."""
        automaton, last = cls(), 0
        vocab = automaton.numbers
        for doc_id, text in sorted(passages):
            symbols = [vocab.setdefault(word, len(vocab) + 1) for word in text.split()]
            last = automaton._extend(last, [*symbols, _SEPARATOR], doc_id)
        return automaton

    def _extend(self, last: int, symbols: Sequence[int], doc_id: int) -> int:
        edges = self.edges
        link = self.link
        length = self.length
        first = self.first
        for symbol in symbols:
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            length.append(length[state] + 1)
            first.append(doc_id)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = link[state]
            if state < 0:
                continue
            target = edges[state][symbol]
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            first.append(first[target])
            link[target] = link[last] = clone
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = link[state]
        return last

    def matching_statistics(self, text: bytes, doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, considering only documents before ``doc_id``."""
        edges = self.edges
        link = self.link
        length = self.length
        first = self.first
        state = match_length = 0
        for symbol in map(self.numbers.get, text.split()):
            while True:
                target = edges[state].get(symbol)
                if target is not None and first[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if state == 0:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def matched_spans(
        self, text: bytes, doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal ``[start, end)`` word spans covered by matches of at least ``min_words``."""
        spans: list[list[int]] = []
        for end, match_length in enumerate(self.matching_statistics(text, doc_id), 1):
            if match_length < min_words:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans

    def to_bytes(self) -> bytes:
        """Serialize to one compressed Arrow row. Integers are delta-encoded because most deltas are 1."""
        int_arrays = {
            "degree": [len(edges) for edges in self.edges],
            "symbol": [symbol for edges in self.edges for symbol in edges],
            "target": [target for edges in self.edges for target in edges.values()],
            "link": self.link,
            "length": self.length,
            "first": self.first,
        }
        columns = {
            name: [np.diff(np.array(values, np.int64), prepend=0)]
            for name, values in int_arrays.items()
        }
        row = pa.record_batch(columns | {"words": [b" ".join(self.numbers)]})
        sink = io.BytesIO()
        with pa.ipc.new_stream(
            sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write(row)
        return sink.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        row = pa.ipc.open_stream(data).read_next_batch()

        def decode_column(name: str) -> list[int]:
            return np.cumsum(row.column(name).values.to_numpy()).tolist()

        degrees = decode_column("degree")
        edges: list[dict[int, int]] = [{} for _ in degrees]
        sources = np.repeat(np.arange(len(degrees)), degrees).tolist()
        for source, symbol, target in zip(
            sources, decode_column("symbol"), decode_column("target")
        ):
            edges[source][symbol] = target
        vocab = {
            word: token_id
            for token_id, word in enumerate(row.column("words")[0].as_py().split(), 1)
        }
        return cls(
            vocab,
            edges,
            decode_column("link"),
            decode_column("length"),
            decode_column("first"),
        )
