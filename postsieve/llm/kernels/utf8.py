"""Incremental UTF-8 decoding that never splits a multibyte character."""

(
    _BETWEEN,
    _ONE_MORE,
    _TWO_MORE,
    _THREE_MORE,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(8)

# Well-formed byte sequences per RFC 3629, as (state, min byte, max byte, next state).
_TRANSITION_RANGES = (
    (_BETWEEN, 0x00, 0x7F, _BETWEEN),
    (_BETWEEN, 0xC2, 0xDF, _ONE_MORE),
    (_BETWEEN, 0xE0, 0xE0, _AFTER_E0),
    (_BETWEEN, 0xE1, 0xEC, _TWO_MORE),
    (_BETWEEN, 0xED, 0xED, _AFTER_ED),
    (_BETWEEN, 0xEE, 0xEF, _TWO_MORE),
    (_BETWEEN, 0xF0, 0xF0, _AFTER_F0),
    (_BETWEEN, 0xF1, 0xF3, _THREE_MORE),
    (_BETWEEN, 0xF4, 0xF4, _AFTER_F4),
    (_ONE_MORE, 0x80, 0xBF, _BETWEEN),
    (_TWO_MORE, 0x80, 0xBF, _ONE_MORE),
    (_THREE_MORE, 0x80, 0xBF, _TWO_MORE),
    (_AFTER_E0, 0xA0, 0xBF, _ONE_MORE),
    (_AFTER_ED, 0x80, 0x9F, _ONE_MORE),
    (_AFTER_F0, 0x90, 0xBF, _TWO_MORE),
    (_AFTER_F4, 0x80, 0x8F, _TWO_MORE),
)
_TRANSITIONS = {
    (state, byte): next_state
    for state, min_byte, max_byte, next_state in _TRANSITION_RANGES
    for byte in range(min_byte, max_byte + 1)
}


class IncrementalUtf8Decoder:
    """Decoder that emits each character once it is complete, and U+FFFD for invalid bytes."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode `data`, buffering any incomplete trailing character for the next call."""
        data = self._held + data
        # UTF-8 is self-synchronizing, so the last three bytes determine the decoder state.
        state, n_pending = _BETWEEN, 0
        for byte in data[-3:]:
            if (state, byte) not in _TRANSITIONS:
                state, n_pending = _BETWEEN, 0
            state = _TRANSITIONS.get((state, byte), _BETWEEN)
            n_pending = 0 if state == _BETWEEN else n_pending + 1
        n_complete = len(data) - n_pending
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer. Return U+FFFD if the stream ends mid-character, or an empty string."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
