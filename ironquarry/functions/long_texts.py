"""Exact token counts for texts that are too long to encode in one call.

An encoding uses over 100x the memory of its text, so the text is encoded in overlapping windows.
Window edges may be tokenized incorrectly because a word is truncated or a prefix space is added.
Each window therefore starts at a token boundary from the previous window, and the two are stitched
together in the middle of their overlap, only if all their tokens match there.

Words are tokenized independently, so stitching at a word boundary is exact. With BPE, stitching
within a word is also exact, because a token sequence is correct if every adjacent pair is. If there
is no valid stitch point, the window grows instead, which costs memory but never changes the count.
"""

from bisect import bisect_left
from collections.abc import Iterable

import tokenizers

WINDOW = 1 << 17
OVERLAP = 3 << 10


class _TextBuffer:
    """Buffer over streamed text chunks, indexed from the start of the current window."""

    def __init__(self, pieces: Iterable[str]):
        self._pieces = filter(None, pieces)
        self._text = ""
        self._start = 0

    def between(self, start: int, end: int) -> str:
        while len(self._text) < self._start + end and (
            chunk := next(self._pieces, None)
        ):
            self._text, self._start = self._text[self._start :] + chunk, 0
        return self._text[self._start + start : self._start + end]

    def skip(self, num_chars: int) -> None:
        self._start += num_chars


class _Window:
    def __init__(self, model: tokenizers.Tokenizer, text: str):
        encoding = model.encode(text, add_special_tokens=False)
        self.length = len(text)
        self.ids = encoding.ids
        self.words = encoding.word_ids
        self.starts = [start for start, _ in encoding.offsets]

    def tokens_between(self, start: int, end: int) -> slice:
        return slice(bisect_left(self.starts, start), bisect_left(self.starts, end))

    def next_start(self) -> int | None:
        """Return the offset of the last word before the overlap (its last token if it is long)."""
        before_overlap = self.tokens_between(
            self.length - 2 * OVERLAP, self.length - OVERLAP
        )
        word_ids = self.words[before_overlap]
        if not word_ids:
            return None
        return self.starts[before_overlap][word_ids.index(word_ids[-1]) or -1]


def _find_token_offset(
    left: _Window, right: _Window, shift: int, allow_mid_word: bool
) -> int | None:
    """Return the token offset of `right`, `shift` characters into `left`, or None if unknown."""
    start = left.length - 2 * OVERLAP // 3
    end = left.length - OVERLAP // 3
    left_span = left.tokens_between(start, end)
    right_span = right.tokens_between(start - shift, end - shift)
    offsets_match = left.starts[left_span] == [
        offset + shift for offset in right.starts[right_span]
    ]
    has_boundary = len(set(left.words[left_span])) >= (1 if allow_mid_word else 2)
    if offsets_match and has_boundary and left.ids[left_span] == right.ids[right_span]:
        return left_span.start - right_span.start
    return None


def count_long_text_tokens(model: tokenizers.Tokenizer, pieces: Iterable[str]) -> int:
    """Count the tokens in a text streamed as chunks, which may be split at any position."""
    allow_mid_word = isinstance(model.model, tokenizers.models.BPE)
    buffer, token_count = _TextBuffer(pieces), 0
    window = _Window(model, buffer.between(0, WINDOW))
    while buffer.between(window.length, window.length + 1):
        shift = window.next_start()
        next_window = (
            _Window(model, buffer.between(shift, shift + WINDOW)) if shift else None
        )
        token_offset = (
            _find_token_offset(window, next_window, shift, allow_mid_word)
            if next_window
            else None
        )
        if token_offset is None:
            window = _Window(model, buffer.between(0, 2 * window.length))
        else:
            buffer.skip(shift)
            window = next_window
            token_count = token_count + token_offset
    return token_count + len(window.ids)
