"""A generalised suffix automaton over sequences of word ids."""

from collections.abc import Iterable, Iterator, Sequence

from outlay.workspace import register_module_by_value

register_module_by_value(__name__)


class SuffixAutomaton:
    """Recognises every substring of a collection of non-empty sequences.

    Symbols are non-negative integers. For each state, ``ends`` lists the occurrences of its
    substrings as (sequence index, exclusive end offset), and ``whole`` lists the sequences that are
    suffixes of its longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        last, prefixes = 0, []
        for sequence_id, sequence in enumerate(sequences):
            for stop, symbol in enumerate(sequence, 1):
                last = self._extend(last, symbol)
                prefixes.append((last, sequence_id, stop))
            # Append a unique separator so that matches cannot cross sequence boundaries.
            last = self._extend(last, -2 - sequence_id)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_id, stop in prefixes:
            while state:
                self.ends[state].append((sequence_id, stop))
                state = self._links[state]

        self.whole: list[list[int]] = [[] for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            *_, (state, _) = self.matching_statistics(sequence)
            self.whole[state].append(sequence_id)
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            self.whole[state] += self.whole[self._links[state]]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol.

        The symbol -1 never matches.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield state, length

    def _extend(self, last: int, symbol: int) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        new_state = self._new_state({}, 0, lengths[last] + 1)
        while last >= 0 and symbol not in transitions[last]:
            transitions[last][symbol] = new_state
            last = links[last]
        if last < 0:
            return new_state
        target = links[new_state] = transitions[last][symbol]
        if lengths[target] > lengths[last] + 1:
            clone = self._new_state(
                dict(transitions[target]), links[target], lengths[last] + 1
            )
            links[target] = links[new_state] = clone
            while last >= 0 and transitions[last].get(symbol) == target:
                transitions[last][symbol] = clone
                last = links[last]
        return new_state

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
