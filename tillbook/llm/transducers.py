"""Byte-level BPE encoding and decoding using finite-state transducers with lazily built transitions.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair encodes to itself
(Berglund, Martens and van der Merwe, 2024). This defines a nondeterministic transducer that reads a
token byte by byte and may end it wherever it forms a valid pair with the previous token.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from tillbook.llm.workers import MEGABYTE, MemoCache

# A candidate split of the pending bytes into tokens; the last token may be incomplete.
Tokenization = tuple[bytes, ...]
# The last emitted token, if still needed, followed by all candidate tokenizations.
State = tuple[bytes, *tuple[Tokenization, ...]]

START_STATE = 0
END_OF_INPUT = 256
MAX_TRANSITIONS = 1_000_000
_ALPHABET_SIZE = END_OF_INPUT + 1
_BYTES = [bytes([byte]) for byte in range(256)]
REPLACEMENT_CHAR = "�"

# Well-formed UTF-8 (Unicode, table 3-7): lead bytes by sequence length, and lead bytes that restrict the second byte.
_LEAD_BYTE_RANGES = {
    1: range(0x00, 0x80),
    2: range(0xC2, 0xE0),
    3: range(0xE0, 0xF0),
    4: range(0xF0, 0xF5),
}
_SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}
_CONTINUATION_BYTES = range(0x80, 0xC0)
_LENGTH_BY_LEAD_BYTE = {
    lead: length for length, leads in _LEAD_BYTE_RANGES.items() for lead in leads
}


def require_all_bytes(ranks: Mapping[bytes, int]) -> None:
    if any(byte not in ranks for byte in _BYTES):
        raise ValueError("A byte-level vocabulary needs a token for every byte")


class MergeTransducer:
    """Encodes bytes to token ids using the subset construction of the nondeterministic BPE transducer.

    A token is emitted as soon as all candidate tokenizations agree on it. The required lookahead is
    bounded by the vocabulary rather than the input (Berglund and van der Merwe, 2023). Once the
    transition cache reaches ``max_transitions`` entries, it is cleared and rebuilt on demand.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        require_all_bytes(ranks)
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        prefixes = (token[: end + 1] for token in ranks for end in range(len(token)))
        self._prefixes = {prefix: prefix for prefix in prefixes}
        self._histories = MemoCache(self._history)
        self._transitions: dict[int, tuple[bytes, int]] = {}
        self._states: list[State] = [(b"", (b"",))]
        self._numbers: dict[State, int] = {}

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as little-endian 32-bit token ids. A piece already in the vocabulary is not split."""
        return self._ids.get(piece) or self.feed((*piece, END_OF_INPUT))[0]

    def feed(
        self, symbols: Iterable[int], state: int = START_STATE
    ) -> tuple[bytes, int]:
        """Consume ``symbols`` and return the emitted token ids and the new state, which is valid only for the next call."""
        get_transition, output = self._transitions.get, []
        for symbol in symbols:
            emitted, state = get_transition(state + symbol) or self._build(
                state, symbol
            )
            output.append(emitted)
        return b"".join(output), state

    def _build(self, state_id: int, symbol: int) -> tuple[bytes, int]:
        emitted, next_state = self._follow(
            self._states[state_id // _ALPHABET_SIZE], symbol
        )
        if len(self._transitions) >= self._max_transitions:
            self._transitions.clear()
            self._numbers.clear()
            del self._states[1:]
            return emitted, self._number(next_state)
        transition = self._transitions[state_id + symbol] = emitted, self._number(
            next_state
        )
        return transition

    def _number(self, state: State | None) -> int:
        """Get or assign a state id. Ids are spaced so that ``state_id + symbol`` is a unique transition key."""
        next_id = len(self._states) * _ALPHABET_SIZE
        state_id = self._numbers.setdefault(state, next_id) if state else START_STATE
        if state_id == next_id:
            self._states.append(state)
        return state_id

    def _follow(self, state: State, symbol: int) -> tuple[bytes, State | None]:
        """Extend each candidate with ``symbol``, and start a new token after the valid encoding of the input so far."""
        last_token, *candidates = state
        for encoding in candidates:
            if self._can_follow(
                encoding[-2] if len(encoding) > 1 else last_token, encoding[-1]
            ):
                break
        else:
            encoding = ()
        if symbol == END_OF_INPUT:
            return b"".join([self._ids[token] for token in encoding]), None

        byte, emitted = _BYTES[symbol], b""
        candidates = [
            (*candidate[:-1], prefix)
            for candidate in candidates
            if (prefix := self._prefixes.get(candidate[-1] + byte))
        ]
        candidates.append((*encoding, byte))
        for token in encoding:
            if not all([candidate[0] == token for candidate in candidates]):
                break
            last_token, emitted, candidates = (
                token,
                emitted + self._ids[token],
                [candidate[1:] for candidate in candidates],
            )
        return emitted, (last_token if len(candidates[0]) == 1 else b"", *candidates)

    def _can_follow(self, left: bytes, right: bytes) -> bool:
        """Replay both tokens' merges to check that no merge across their boundary would take priority."""
        if right not in self._ranks or not (right_history := self._histories[right]):
            return False
        left_history = self._histories[left] if left else ()
        i = 0
        j = 0
        while i < len(left_history):
            (left_rank, _, tail), (right_rank, head, _) = (
                left_history[i],
                right_history[j],
            )
            if left_rank > self._ranks.get(tail + head, math.inf) <= right_rank:
                return False
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
        return True

    def _history(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return each merge's rank with the first and last parts before it, or an empty list if ``token`` is unreachable."""
        parts = [_BYTES[byte] for byte in token]
        history = []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(a + b, math.inf), index)
                for index, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            if rank == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (math.inf, token, token)]


class StreamDecoder:
    """Incrementally decodes token ids to text. The state holds the bytes of an incomplete UTF-8 character.

    Out-of-vocabulary ids and ill-formed byte sequences are each replaced with U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._moves = MemoCache(self._moves_from)

    def stream(self, token_ids: Iterable[int]) -> Iterator[str]:
        """Yield the characters completed by each token id as soon as it is read."""
        transitions = initial_transitions = self._moves[b""]
        for token_id in token_ids:
            text, pending = transitions[token_id]
            transitions = self._moves[pending] if pending else initial_transitions
            yield text
        if transitions is not initial_transitions:
            yield REPLACEMENT_CHAR

    def _moves_from(self, pending: bytes) -> MemoCache:
        """Create a transition cache. Mid-character states get a small one: there are thousands, each with few continuations."""
        return MemoCache(
            partial(self._transition, pending), 4096 if pending else 32 * MEGABYTE
        )

    def _transition(self, pending: bytes, token_id: int) -> tuple[str, bytes]:
        text = ""
        for byte in self._tokens.get(token_id, REPLACEMENT_CHAR.encode()):
            valid_range = (
                _SECOND_BYTE_RANGES.get(pending[0], _CONTINUATION_BYTES)
                if len(pending) == 1
                else _CONTINUATION_BYTES
            )
            if pending and byte not in valid_range:
                text, pending = text + REPLACEMENT_CHAR, b""
            pending += bytes([byte])
            if pending[0] not in _LENGTH_BY_LEAD_BYTE:
                text, pending = text + REPLACEMENT_CHAR, b""
            elif len(pending) == _LENGTH_BY_LEAD_BYTE[pending[0]]:
                text, pending = text + pending.decode(), b""
        return text, pending
