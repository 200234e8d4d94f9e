"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token IDs.

While reading a piece, the current token may have started at any position from which the bytes read
so far form a proper prefix of a token. Guessing that position gives a nondeterministic machine. No
merge crosses a true token boundary, so each candidate position determines all preceding tokens. The
deterministic machine tracks all candidates at once and emits their common token prefix. The bytes
read but not yet emitted are its lookahead, which fully determines the candidates and therefore
identifies the state.

Lookahead is bounded by the vocabulary rather than the piece length (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023), and is one or two tokens in practice. There are too many
states to precompute, so transitions are compiled lazily on first use.
"""

from functools import lru_cache
from math import inf

Tokens = tuple[int, ...]

_END = 256


class Transducer:
    """BPE encoder whose output matches tiktoken for the same ranks."""

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 600_000):
        self._ranks = ranks
        self._widths = {rank: len(token) for token, rank in ranks.items()}
        self._unfinished = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._max_transitions = max_transitions
        self._merged = lru_cache(maxsize=1 << 16)(self._merge)
        self._transitions: dict[int, tuple[int, Tokens]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece as token IDs. A piece that is already a token bypasses merging."""
        if (token_id := self._ranks.get(piece)) is not None:
            return [token_id]
        tokens: list[int] = []
        state, get_transition = 0, self._transitions.get
        for byte in piece:
            state, emitted = get_transition(state + byte) or self._compile(state, byte)
            tokens += emitted
        tokens += (get_transition(state + _END) or self._compile(state, _END))[1]
        return tokens

    @property
    def longest_lookahead(self) -> int:
        """The maximum lookahead, in bytes, among the states built so far."""
        return max(map(len, self._states))

    def _forget(self) -> None:
        """Reset the cached states and transitions.

        State IDs are multiples of 512, so `state + byte` uniquely identifies a transition.
        """
        self._lookaheads = [b""]
        self._states = {b"": 0}
        self._transitions.clear()

    def _state(self, lookahead: bytes) -> int:
        state = self._states.setdefault(lookahead, len(self._lookaheads) << 9)
        if state >> 9 == len(self._lookaheads):
            self._lookaheads.append(lookahead)
        return state

    def _compile(self, state: int, byte: int) -> tuple[int, Tokens]:
        lookahead = self._lookaheads[state >> 9]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._state(lookahead)
        if byte == _END:
            transition = 0, self._merged(lookahead)
        else:
            lookahead += bytes((byte,))
            emitted = self._agreed(lookahead)
            transition = (
                self._state(lookahead[sum(map(self._widths.get, emitted)) :]),
                emitted,
            )
        self._transitions[state + byte] = transition
        return transition

    def _agreed(self, lookahead: bytes) -> Tokens:
        """Return the leading tokens of the encoding that no further input can change."""
        common_prefix = None
        for start in range(len(lookahead) + 1):
            if lookahead[start:] in self._unfinished:
                candidate = self._merged(lookahead[:start])
                common_prefix = candidate if common_prefix is None else common_prefix
                while candidate[: len(common_prefix)] != common_prefix:
                    common_prefix = common_prefix[:-1]
                if not common_prefix:
                    break
        return common_prefix

    def _merge(self, data: bytes) -> Tokens:
        """Apply BPE merges to a short byte string, lowest rank first and leftmost on ties."""
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(data[i : i + 2], inf) for i in range(len(data) - 1)]
        while ranks and (min_rank := min(ranks)) < inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return tuple(map(self._ranks.__getitem__, parts))
