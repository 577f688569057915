"""Suffix automaton construction and vectorized longest-match parsing for batches of text."""

from dataclasses import dataclass

import numpy as np

from filmlake.llm.arrays import translate_bytes

LANE_SYMBOLS = 1_024


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton that recognizes exactly the substrings of a reference text, stored as an edge list.

    It has at most two states and three edges per byte of the text. State 0 is the initial state, and an edge's
    symbol is the 1-based index of its byte in the alphabet.
    """

    text_length: int
    alphabet: bytes
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @staticmethod
    def of(text: bytes) -> "SuffixAutomaton":
        alphabet = bytes(sorted(set(text)))
        states = _build_transitions(text.translate(_build_symbol_table(alphabet)))
        edges = (
            value
            for source, state in enumerate(states)
            for edge in state.items()
            for value in (source, *edge)
        )
        return SuffixAutomaton(
            len(text), alphabet, *np.fromiter(edges, np.int32).reshape(-1, 3).T.copy()
        )

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of phrase starts from a greedy longest-match parse of ``data`` against the reference text.

        A byte missing from the reference text forms its own phrase. The data is split into lanes that advance
        one byte per vectorized step, each assumed to start at a phrase boundary. Each lane is then reparsed
        from the previous lane's actual end state until the two parses converge, so the result is exact.
        """
        table = self._moves()
        num_lanes = -(-len(data) // LANE_SYMBOLS)
        symbols = np.zeros(num_lanes * LANE_SYMBOLS, np.uint8)
        symbols[: len(data)] = translate_bytes(data, _build_symbol_table(self.alphabet))

        transitions = np.empty((LANE_SYMBOLS, num_lanes), np.int32)
        current_transitions = np.zeros(num_lanes, np.int32)
        for step, column in zip(
            transitions, symbols.reshape(num_lanes, LANE_SYMBOLS).T.copy()
        ):
            current_transitions = table.take(
                (current_transitions >> 1) + column, out=step, mode="clip"
            )

        transitions_view = memoryview(transitions)
        symbols_view = memoryview(symbols)
        table_view = memoryview(table)
        for lane in range(1, num_lanes):
            actual_transition = transitions_view[LANE_SYMBOLS - 1, lane - 1]
            for step, symbol in enumerate(
                symbols_view[lane * LANE_SYMBOLS : (lane + 1) * LANE_SYMBOLS]
            ):
                actual_transition = table_view[(actual_transition >> 1) + symbol]
                if actual_transition == transitions_view[step, lane]:
                    break
                transitions_view[step, lane] = actual_transition
        return (transitions.astype(np.uint8) & 1).T.reshape(-1)[: len(data)].view(bool)

    def _moves(self) -> np.ndarray:
        """Build the flat state-by-symbol transition table.

        Each entry is twice the next state's row offset, plus 1 if the symbol starts a phrase.
        """
        width = len(self.alphabet) + 1
        is_initial_edge = self.sources == 0
        restart_row = np.ones(width, np.int32)
        restart_row[self.symbols[is_initial_edge]] += (
            2 * width * self.targets[is_initial_edge]
        )
        table = np.tile(restart_row, self.targets.max(initial=0) + 1)
        table[self.sources * width + self.symbols] = (
            2 * width * self.targets + is_initial_edge
        )
        return table


def _build_symbol_table(alphabet: bytes) -> bytes:
    return bytes(alphabet.find(value) + 1 for value in range(256))


def _build_transitions(symbols: bytes) -> list[dict[int, int]]:
    """Build each state's outgoing edges using the online construction of Blumer et al. (1985)."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(
        state_edges: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        edges.append(state_edges)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = suffix_links[last] = suffix_links[target] = add_state(
                dict(edges[target]), suffix_links[target], max_lengths[state] + 1
            )
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges
