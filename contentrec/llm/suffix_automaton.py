"""Suffix automaton for one reference shard (Blumer et al., 1985), built and queried on the executors."""

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from contentrec.batches import get_parent_indices

NO_MATCH = np.iinfo(np.int64).max


def build_automaton(passages: Sequence[np.ndarray], doc_ids: Iterable[int]) -> bytes:
    """Build and serialize an automaton of all substrings of ``passages``, which must be sorted by ``doc_ids``.

    Each state stores the document that created it, which is therefore the first to contain the state's substrings.
    """
    symbols, alphabet = pd.factorize(np.concatenate([np.empty(0, np.int64), *passages]))
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    first_doc_ids = [NO_MATCH]

    def add_state(
        state_transitions: dict, suffix_link: int, length: int, doc_id: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        first_doc_ids.append(doc_id)
        return len(transitions) - 1

    def get_or_clone_target(state: int, symbol: int) -> int:
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = suffix_links[target] = add_state(
            transitions[target].copy(),
            suffix_links[target],
            lengths[state] + 1,
            first_doc_ids[target],
        )
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
        return clone

    for passage, doc_id in zip(
        np.split(symbols, np.cumsum([len(words) for words in passages])), doc_ids
    ):
        last = 0
        for symbol in passage.tolist():
            if symbol in transitions[last]:
                last = get_or_clone_target(last, symbol)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last] = get_or_clone_target(state, symbol)

    columns = {
        "alphabet": alphabet,
        "degree": np.fromiter(map(len, transitions), np.int32),
        "symbol": np.fromiter(chain.from_iterable(transitions), np.int32),
        "target": np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        ),
        "link": np.array(suffix_links, np.int32),
        "length": np.array(lengths, np.int32),
        "first": np.array(first_doc_ids, np.int64),
    }
    # Delta-encode the targets: most transitions lead to the next state, so deltas compress far better.
    columns["target"] -= get_parent_indices(columns["degree"]).astype(np.int32)
    batch = pa.record_batch({name: [column] for name, column in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class SuffixAutomaton:
    """An automaton deserialized from the output of :func:`build_automaton`, used to match passages."""

    def __init__(self, stored: bytes):
        batch = pa.ipc.open_stream(stored).read_next_batch()
        arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        self._alphabet = pd.Index(arrays["alphabet"])
        source_states = get_parent_indices(arrays["degree"])
        keys = source_states * len(self._alphabet) + arrays["symbol"]
        self._moves = dict(
            zip(keys.tolist(), (source_states + arrays["target"]).tolist())
        )
        self._link, self._length, self._first = (
            arrays[name].tolist() for name in ("link", "length", "first")
        )

    def first_holders(self, words: np.ndarray, width: int) -> list[int]:
        """Return the id of the shard's first document containing each window of ``width`` words, or ``NO_MATCH``.

        Computes the matching statistics of ``words``, with each match truncated to ``width``.
        """
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        first_doc_ids = self._first
        stride = len(self._alphabet)
        doc_ids, state, match_length = [], 0, 0
        for symbol in self._alphabet.get_indexer(words).tolist():
            if symbol < 0:
                state = match_length = 0
            else:
                while (target := transitions.get(state * stride + symbol)) is None:
                    state = suffix_links[state]
                    match_length = lengths[state]
                state, match_length = target, match_length + 1
                if lengths[suffix_links[state]] >= width:
                    state = suffix_links[state]
            doc_ids.append(first_doc_ids[state] if match_length >= width else NO_MATCH)
        return doc_ids[width - 1 :]
