"""Task-local content-defined chunking using a gear rolling hash."""

import numpy as np

from chatweir.llm.arrays import mix64, concat_ranges

# The hash shifts one bit per byte, so the window size in bytes equals the hash width in bits.
GEAR_WINDOW = 16

_GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at every byte, vectorized by repeatedly doubling the window."""
    hashes, window = _GEAR[data], 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def find_chunk_starts(data: np.ndarray, offsets: np.ndarray, radius: int) -> np.ndarray:
    """Return the sorted chunk start offsets for UTF-8 texts. Each chunk ends where the next starts.

    A boundary is placed where the hash of the preceding bytes is a local maximum within ``radius`` bytes
    on either side. This uses only local context, so an insertion does not shift distant boundaries. Chunk
    sizes stay near ``2 * radius``, whereas a bitmask test would give high variance. Word starts take
    priority over other positions, and characters are never split. If the maximum recurs, as with a
    repeated word, each chunk spans a fixed number of periods. Chunks are capped at about ``8 * radius``.
    """
    # Pad with spaces so each text's boundaries are independent of adjacent texts.
    padding = GEAR_WINDOW + radius
    lengths = np.diff(offsets)
    is_text = np.insert(np.ones(len(data), bool), np.repeat(offsets, padding), False)
    padded = np.full(len(is_text), ord(" "), np.uint8)
    padded[is_text] = data

    scores = np.roll(
        compute_gear_hashes(padded) >> 1 | (padded <= ord(" ")).astype(np.uint16) << 15,
        1,
    )
    scores *= is_text & _is_utf8_start_byte(padded)
    window_max = _sliding_max(scores, radius)
    is_peak = (
        (scores > 0)
        & (scores >= np.roll(window_max, radius))
        & (scores >= np.roll(window_max, -1))
    )
    peak_positions = np.flatnonzero(is_peak)
    is_peak[peak_positions] = _thin_tied_peaks(peak_positions, radius)

    is_chunk_start = is_peak[is_text]
    is_chunk_start[offsets[:-1][lengths > 0]] = True
    starts = np.flatnonzero(is_chunk_start)
    num_splits = (np.diff(starts, append=len(data)) - 1) // (8 * radius)
    forced_starts = np.repeat(starts, num_splits) + 8 * radius * concat_ranges(
        np.ones_like(num_splits), num_splits
    )
    for _ in range(3):
        forced_starts -= ~_is_utf8_start_byte(data[forced_starts])
    is_chunk_start[forced_starts] = True
    return np.flatnonzero(is_chunk_start)


def _thin_tied_peaks(peak_positions: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask keeping the first of each run of peaks tied within ``radius``, then about one per two radii."""
    gaps = np.diff(peak_positions, prepend=-radius - 1)
    indices = np.arange(len(peak_positions))
    index_in_run = indices - np.maximum.accumulate(indices * (gaps > radius))
    return index_in_run % -(-2 * radius // gaps) == 0


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum over the window of ``width`` values starting at each position."""
    maxima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        maxima[:-step] = np.maximum(maxima[:-step], maxima[step:])
        current_width += step
    return maxima
