"""Approximate substring search under edit distance, using locality-sensitive hashing.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window. Each
step emits the symbol at the current position and advances by a random bit that depends on the step
and symbol. Walks over similar windows resynchronize after an edit, which maps edit distance to
Hamming distance. Bit sampling then hashes selected coordinates of the embedding into keys.

Walks agree in long runs rather than at scattered steps, so each key samples one contiguous segment.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from watchtally.llm.batches import lengths_to_offsets, concat_ranges

# Longer items are split into multiple windows, which keeps index size linear in item length.
MAX_WIDTH = 512
EMBEDDING_STEPS_PER_SEGMENT = 40
SAMPLE_FRACTION = 0.6
KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Per size class: the number of edited copies used to estimate recall, and the walk limit.
TRIALS = 400
MAX_WALKS = 64


class CgkWalk:
    """A random CGK embedding of windows, with the coordinates sampled for its hash keys."""

    def __init__(self, width: int, segment_length: int, rng: np.random.Generator):
        # A walk advances on half of its steps on average, so covering the window takes 2 * width.
        shape = (2 * width // segment_length, segment_length)
        self._factors = rng.integers(256, size=shape, dtype=np.uint8) | 1
        self._addends = rng.integers(256, size=shape, dtype=np.uint8)
        self._sampled = (
            rng.random(shape).argsort(axis=1) < SAMPLE_FRACTION * segment_length
        )

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield every window's hash key and current position after each segment."""
        positions = starts.copy()
        for segment_idx, steps in enumerate(
            map(zip, self._factors, self._addends, self._sampled)
        ):
            keys = np.full(len(positions), segment_idx << 8, np.uint64)
            for factor, addend, is_sampled in steps:
                emitted = symbols.take(positions, mode="clip")
                if is_sampled:
                    keys += emitted
                    keys *= KEY_MULTIPLIER
                positions += (emitted * factor + addend) >> 7
            yield keys, positions.copy()


class KeyTable:
    """A lookup table from one walk's hash keys to their positions in the indexed windows."""

    def __init__(
        self, walk: CgkWalk, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ):
        entries = []
        for keys, positions in walk.keys(symbols, starts):
            # Walks from adjacent starts converge quickly, so deduplicate their entries.
            is_distinct = np.r_[
                True, (keys[1:] != keys[:-1]) | (positions[1:] != positions[:-1])
            ]
            keep_mask = (is_distinct | (ends != np.roll(ends, 1))) & (positions <= ends)
            entries.append((keys[keep_mask], positions[keep_mask].astype(np.int32)))
        keys, key_positions = map(np.concatenate, zip(*entries))
        order = np.argsort(keys)
        self._walk = walk
        self._keys = keys[order]
        self._places = key_positions[order]
        # A sparse bitmap filters out nearly all non-matching keys before the binary search.
        bits = len(self._keys).bit_length() + 5
        self._shift = np.uint64(64 - bits)
        self._present = np.zeros(1 << bits, bool)
        self._present[self._keys >> self._shift] = True

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (position in ``symbols``, indexed position) pairs with equal keys."""
        for keys, positions in self._walk.keys(symbols, starts):
            candidates = np.flatnonzero(
                self._present.take((keys >> self._shift).view(np.int64))
            )
            first_match = np.searchsorted(self._keys, keys[candidates])
            counts = (
                np.searchsorted(self._keys, keys[candidates], side="right")
                - first_match
            )
            yield np.c_[
                np.repeat(positions[candidates], counts),
                self._places[concat_ranges(first_match, counts)],
            ]


@dataclass
class PackedTexts:
    """Texts stored as a flat array of code points with offsets."""

    points: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        self.lengths = np.diff(self.offsets)
        # Walks use only the low byte of each code point, which can only add false candidates.
        self.symbols = self.points.astype(np.uint8)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.points[self.offsets[index] : self.offsets[index + 1]]

    def windows(self, stride: int) -> np.ndarray:
        counts = -(-self.lengths // stride)
        return np.repeat(self.offsets[:-1], counts) + concat_ranges(0, counts) * stride

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing the symbol just before each position."""
        return np.clip(
            np.searchsorted(self.offsets, positions) - 1, 0, len(self.lengths) - 1
        )


class EditIndex:
    """An index for finding copies of items within ``max_edit_ratio`` edits per character.

    Items are grouped into size classes, whose window width is the largest power of two that fits
    their items. Query windows overlap, and items are indexed at every offset within the stride, so
    exact copies are always found. Walks are added until recall on randomly edited copies reaches
    ``target_recall``.
    """

    def __init__(
        self, items: PackedTexts, max_edit_ratio: float, target_recall: float, seed: int
    ):
        self._items, self._ratio = items, max_edit_ratio
        self._tables: dict[tuple[int, int], list[KeyTable]] = defaultdict(list)
        widths = np.minimum(2 ** np.log2(items.lengths).astype(int), MAX_WIDTH)
        for width in np.unique(widths).tolist():
            rng = np.random.default_rng([seed, width])
            self._index_class(
                np.flatnonzero(widths == width), width, target_recall, rng
            )

    def search(self, texts: PackedTexts) -> dict[tuple[int, int], int]:
        """Return the exact edit distance for each matching (text index, item index) pair."""
        pairs = [np.empty((0, 2), np.int64)]
        for (_, stride), tables in self._tables.items():
            starts = texts.windows(stride)
            for table in tables:
                pairs += table.collisions(texts.symbols, starts)
        text_pos, item_pos = np.concatenate(pairs).T
        text_idx = texts.holding(text_pos)
        item_idx = self._items.holding(item_pos)
        start = (
            text_pos
            - texts.offsets[text_idx]
            - (item_pos - self._items.offsets[item_idx])
        )

        distances, checked_until = {}, {}
        for text_idx, item_idx, start in np.unique(
            np.c_[text_idx, item_idx, start], axis=0
        ).tolist():
            if (
                start > checked_until.get((text_idx, item_idx), -math.inf)
                and distances.get((text_idx, item_idx)) != 0
            ):
                pattern = self._items[item_idx]
                max_edits = int(len(pattern) * self._ratio)
                checked_until[text_idx, item_idx] = start + max_edits
                window = texts[text_idx][
                    max(start - max_edits, 0) : start + len(pattern) + 2 * max_edits
                ]
                distance = infix_distance(pattern, window)
                if distance <= distances.get((text_idx, item_idx), max_edits):
                    distances[text_idx, item_idx] = distance
        return distances

    def _index_class(
        self, item_indices: np.ndarray, width: int, target_recall: float, rng
    ) -> None:
        segment_length = min(EMBEDDING_STEPS_PER_SEGMENT, width * 5 // 8)
        stride = min(width // 2, width - segment_length)
        items = self._items
        counts = items.lengths[item_indices] // width
        windows = (
            np.repeat(items.offsets[item_indices], counts)
            + concat_ranges(0, counts) * width
        )
        starts = concat_ranges(windows, np.full(len(windows), stride))
        ends = np.repeat(items.offsets[item_indices + 1], counts * stride)

        source_indices = rng.choice(item_indices, TRIALS)
        copies = [
            _apply_random_edits(items[i][: 2 * width], self._ratio, stride, rng)
            for i in source_indices
        ]
        trials = PackedTexts(
            np.concatenate(copies), lengths_to_offsets([len(copy) for copy in copies])
        )
        is_matched = np.zeros(TRIALS, bool)
        tables = self._tables[width, stride]
        while not tables or is_matched.mean() < target_recall:
            if len(tables) == MAX_WALKS:
                raise ValueError(
                    f"recall {target_recall} is out of reach for items of {width} characters"
                )
            tables.append(
                KeyTable(
                    CgkWalk(width, segment_length, rng), items.symbols, starts, ends
                )
            )
            for pairs in tables[-1].collisions(trials.symbols, trials.windows(stride)):
                trial_idx = trials.holding(pairs[:, 0])
                item_idx = items.holding(pairs[:, 1])
                is_matched[trial_idx[source_indices[trial_idx] == item_idx]] = True


def infix_distance(pattern: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text`` (Myers, 1999)."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern.tolist()):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text.tolist():
        match_mask = symbol_masks[symbol]
        diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
    return min_distance


def _apply_random_edits(
    item: np.ndarray, max_edit_ratio: float, stride: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly edit up to ``max_edit_ratio`` of an item and add a prefix to vary window alignment."""
    symbols = item.tolist()
    max_edits = int(len(item) * max_edit_ratio)
    for _ in range(rng.integers(min(max_edits, 1), max_edits + 1)):
        position = rng.integers(len(symbols))
        n_deleted, n_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
        symbols[position : position + n_deleted] = [
            item[rng.integers(len(item))]
        ] * n_inserted
    return np.array([*rng.choice(item, rng.integers(stride)), *symbols], np.uint32)
