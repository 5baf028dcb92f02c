"""Words and lines of many texts at once, as numpy arrays.

Words follow :func:`bugsift.llm.documents.word_bytes`. Nothing is done word by
word in Python, so whole corpora can be split and hashed cheaply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bugsift.llm.documents import WORD_BYTES

CHUNK_BYTES = 1 << 19       # texts described together hold about so many bytes
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# _FIRST_BYTES[n] keeps the first n bytes of a run of 8.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread each number over 64 bits; different ones stay different."""
    values = (values ^ values >> np.uint64(32)) * MULTIPLIER
    return values ^ values >> np.uint64(29)


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of some texts, end to end, and the places where they begin and end.

    A null text is empty. Every text is whole in one chunk.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(places, places[at] + CHUNK_BYTES, "right")) - 1)
        yield data[places[at]:places[end]], places[at:end + 1] - places[at]
        at = end


def split_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and 64-bit hash of every word. No word crosses ``bounds``.

    Words are read 8 bytes at a time; those of up to 8 bytes never share a hash.
    """
    folded = b" " + data.tobytes().translate(WORD_BYTES) + b" " * 8
    inside = np.frombuffer(folded, np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    cuts = np.unique(bounds)
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts = np.insert(starts, np.searchsorted(starts, cuts), cuts)
    ends = np.insert(ends, np.searchsorted(ends, cuts), cuts)

    runs = np.ndarray(len(data) + 1, "<u8", folded, offset=1, strides=(1,))
    sizes = ends - starts
    hashes = runs[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]
    long = np.flatnonzero(sizes > 8)
    if len(long):
        more = (sizes[long] - 1) >> 3       # runs behind the first
        begins = np.cumsum(more) - more
        nth = np.arange(1, more.sum() + 1) - np.repeat(begins, more)
        rest = np.repeat(sizes[long], more) - 8 * nth
        values = runs[np.repeat(starts[long], more) + 8 * nth] & _FIRST_BYTES[np.minimum(rest, 8)]
        hashes[long] = _mixed(hashes[long]) + np.add.reduceat(
            _mixed(values ^ nth.astype(np.uint64) * MULTIPLIER), begins)
    return starts, _mixed(hashes)


def text_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in the text and first byte of every line."""
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(bounds, breaks, "right") - 1
    number = np.arange(1, len(breaks) + 1) - np.searchsorted(breaks, bounds)[text]
    # The first line of a text stands before those that follow its line breaks.
    texts = np.arange(len(bounds) - 1)
    place = np.searchsorted(text, texts)
    return (np.insert(text, place, texts), np.insert(number, place, 0),
            np.insert(breaks + 1, place, bounds[:-1]))


def lines_with_words(data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in the text and number of words of every line that has a word."""
    text, number, begins = text_lines(data, bounds)
    words = np.diff(np.searchsorted(word_starts, begins), append=len(word_starts))
    used = words > 0
    return text[used], number[used], words[used]
