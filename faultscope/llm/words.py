"""Hashes of words and word sequences for whole batches of texts, computed with numpy.

All hashes are 64-bit polynomials over bytes or word hashes.  Differences of
running sums give the hash of any span in one step, so the cost does not
depend on the length of the sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Bytes of text handled at once; a single longer text makes a piece of its own.
PIECE = 2 << 20
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

_blank = np.zeros(256, bool)
_blank[[0x20, *range(0x09, 0x0E)]] = True
_exact = np.arange(1, 257, dtype=np.uint64)
_lower = _exact.copy()
_lower[ord("A") : ord("Z") + 1] = _exact[ord("a") : ord("z") + 1]


class _Powers(dict):
    """Lists of powers by base; they are worked out anew in every process instead of being sent there."""

    def __reduce__(self):
        return _Powers, ()


_known_powers = _Powers()


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``; the longest list so far is kept."""
    if base not in _known_powers or len(_known_powers[base]) < count:
        steps = np.full(1 << max(16, count.bit_length()), base, np.uint64)
        steps[0] = 1
        _known_powers[base] = np.multiply.accumulate(steps)
    return _known_powers[base][:count]


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(base, len(codes)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), len(codes) + 1)[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pieces(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in UTF-8 (null as empty) in pieces of bounded size, with the place of each piece's first."""
    first, size, piece = 0, 0, []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if piece and size + len(data) > PIECE:
            yield first, piece
            first, size, piece = first + len(piece), 0, []
        piece.append(data)
        size += len(data) + 1
    if piece:
        yield first, piece


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts``, and where each text's words start and end among them.

    Words are separated by ASCII white space.  With ``lower``, A to Z count
    as a to z.  Text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    blank = _blank[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    hashes = _span_hashes((_lower if lower else _exact)[data], starts, ends, _BYTE_BASE)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return hashes, np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths + 1)]))


def sequences(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of every sequence of ``length`` words that lies within one text."""
    if len(hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text[: len(text) - length + 1] == text[length - 1 :])
    return starts, _span_hashes(hashes, starts, starts + length, _WORD_BASE)


def spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to before its end."""
    return _span_hashes(hashes, starts, ends, _WORD_BASE)


def whole_texts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of each text's complete word sequence."""
    return _span_hashes(hashes, offsets[:-1], offsets[1:], _WORD_BASE)
