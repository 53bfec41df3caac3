"""A word-level suffix automaton (Blumer et al., 1985) for computing matching statistics against a set of passages."""

from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartflow.llm.arrays import lengths_to_offsets, split_words

# Sentinel codes: SEPARATOR terminates each passage, and UNKNOWN represents any out-of-vocabulary word.
SEPARATOR, UNKNOWN = -1, -2


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays, which serialize compactly and need no unpacking.

    State 0 is the empty string. The transitions of state ``s`` are at
    ``first_edges[s]:first_edges[s + 1]``, sorted by label.
    ``earliest`` is the smallest id of a document that contains the state's substrings.
    """

    vocabulary: pa.Array
    first_edges: array
    labels: array
    targets: array
    links: array
    lengths: array
    earliest: array

    @staticmethod
    def most_bytes(num_words: int, text_bytes: int) -> int:
        """Return an upper bound in bytes, given fewer than two states and three transitions per word or separator."""
        return 2 * num_words * (2 * 20 + 3 * 8) + 4 * num_words + text_bytes

    @classmethod
    def of(cls, passages: pa.Table) -> "SuffixAutomaton":
        """Build an automaton from rows of doc_id and text.

        Rows are inserted in doc_id order, so each state records the earliest document that contains it.
        """
        passages = passages.select(["doc_id", "text"]).sort_by("doc_id")
        words = split_words(passages["text"].combine_chunks())
        codes = np.insert(words.codes, words.offsets[1:], SEPARATOR)
        doc_ids = np.repeat(passages["doc_id"].to_numpy(), np.diff(words.offsets) + 1)

        edges = [{}]
        suffix_links = array("i", [-1])
        lengths = array("i", [0])
        min_doc_ids = array("q", [0])

        def add_state(
            transitions: dict, suffix_link: int, length: int, doc_id: int
        ) -> int:
            edges.append(transitions)
            suffix_links.append(suffix_link)
            lengths.append(length)
            min_doc_ids.append(doc_id)
            return len(edges) - 1

        last = 0
        for code, doc_id in zip(codes.tolist(), doc_ids.tolist()):
            state = last
            last = add_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and code not in edges[state]:
                edges[state][code] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = edges[state][code]
            if lengths[target] > lengths[state] + 1:
                clone = add_state(
                    edges[target].copy(),
                    suffix_links[target],
                    lengths[state] + 1,
                    min_doc_ids[target],
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state][code] == target:
                    edges[state][code] = clone
                    state = suffix_links[state]

        out_degrees = np.fromiter(map(len, edges), np.int32)
        labels = np.fromiter(chain.from_iterable(edges), np.int32)
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
        order = np.lexsort((labels, np.repeat(np.arange(len(edges)), out_degrees)))
        csr_arrays = (
            lengths_to_offsets(out_degrees).astype(np.int32),
            labels[order],
            targets[order],
        )
        return cls(
            words.vocabulary,
            *(array("i", values.tobytes()) for values in csr_arrays),
            suffix_links,
            lengths,
            min_doc_ids
        )

    def repeated_spans(
        self, texts: pa.Array, doc_ids: Sequence[int], min_words: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (row, start, end) for each maximal span of at least ``min_words`` words found in an earlier document."""
        words = split_words(texts)
        codes = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(UNKNOWN)
            .to_numpy()[words.codes]
        )
        for row, doc_id in enumerate(doc_ids):
            row_codes = codes[words.offsets[row] : words.offsets[row + 1]].tolist()
            match_lengths = np.array([*self.matching_statistics(row_codes, doc_id), 0])
            for last in np.flatnonzero(
                (match_lengths[:-1] >= min_words)
                & (match_lengths[1:] <= match_lengths[:-1])
            ).tolist():
                yield row, last + 1 - int(match_lengths[last]), last + 1

    def matching_statistics(self, codes: Sequence[int], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest span ending at each word that occurs in a document with a smaller id."""
        _, edge_offsets, labels, targets, suffix_links, lengths, min_doc_ids = self
        state = match_length = 0
        for code in codes:
            while True:
                end = edge_offsets[state + 1]
                edge = bisect_left(labels, code, edge_offsets[state], end)
                if (
                    edge < end
                    and labels[edge] == code
                    and min_doc_ids[targets[edge]] < doc_id
                ):
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            yield match_length
