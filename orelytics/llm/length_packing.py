"""How to fill sequences of fixed length with documents, from their lengths alone.

The histogram of lengths (at most one number per token of a sequence) is all
that packing needs, however many documents there are:

1. List the patterns of two or three lengths that fill a sequence exactly.
2. Find how often to use each, by non-negative least squares: the documents
   that the patterns take should match the histogram.
3. Round those counts, and pack what is left into the fullest sequence that
   still has room, longest documents first.

The result is a list of slots. A slot takes so many documents of one length and
puts them at one place of consecutive sequences.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np

# Patterns that join the fit at a time.
JOINING = 128
# Share of the documents that the patterns should take. The others have about
# the same mix of lengths, so long ones find short ones to go with them.
FITTED = 0.5
# Fits at most; what they leave is packed all the same.
FITS = 12


class Slots(NamedTuple):
    """Arrays with an entry per slot. Documents of ``length`` numbered from
    ``first`` on, ``each`` of them to a sequence, go to the sequences from
    ``sequence`` on, at ``offset``. Ordered by length and ``first``."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the documents with these lengths, numbered
        from 0 within each length."""
        keys = self.length.astype(np.uint64) << np.uint64(48) | self.first.astype(np.uint64)
        wanted = lengths.astype(np.uint64) << np.uint64(48) | numbers.astype(np.uint64)
        slot = np.searchsorted(keys, wanted, side="right") - 1
        within = numbers - self.first[slot]
        return self.sequence[slot] + within // self.each[slot], self.offset[slot] + within % self.each[slot] * lengths


def exact_patterns(present: np.ndarray, size: int) -> np.ndarray:
    """Rows of three ascending lengths of ``present`` that add up to ``size``;
    the first may be 0, for none."""
    allowed = np.zeros(size + 1, dtype=bool)
    allowed[present] = True
    allowed[0] = True
    rows = [np.zeros((0, 3), dtype=np.int64)]
    for short in np.flatnonzero(allowed[: size // 3 + 1]):
        middle = np.arange(max(short, 1), (size - short) // 2 + 1)
        middle = middle[allowed[middle] & allowed[size - short - middle]]
        rows.append(np.column_stack([np.full(len(middle), short), middle, size - short - middle]))
    return np.concatenate(rows)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern (0 or more, not whole), so that the taken
    documents are closest to the histogram.

    An active-set method. The patterns that would shrink the remaining error
    most join the fit, no two with a common length at a time; patterns whose
    count would fall below 0 leave it.
    """
    size = len(histogram) - 1
    present = np.arange(size + 1) > 0  # length 0 stands for no document
    counts, active = np.zeros(len(patterns)), np.zeros(0, dtype=np.int64)
    scale = max(1.0, histogram.max())
    for _ in range(FITS):
        taken = np.bincount(patterns[active].ravel(), weights=np.repeat(counts[active], 3), minlength=size + 1)
        error = present * (histogram - taken)
        gain = error[patterns].sum(axis=1)
        gain /= np.sqrt((patterns > 0).sum(axis=1))
        gain[active] = 0
        best = np.argsort(-gain, kind="stable")[: 50 * JOINING]
        used, joining = np.zeros(size + 1, dtype=bool), []
        for pattern in best[gain[best] > 1e-6 * scale].tolist():
            lengths = patterns[pattern][patterns[pattern] > 0]
            if len(joining) < JOINING and not used[lengths].any():
                used[lengths] = True
                joining.append(pattern)
        if not joining:
            break
        active = np.concatenate([active, joining]).astype(np.int64)
        counts[:] = 0
        while len(active):
            columns = np.zeros((size + 1, len(active)))
            np.add.at(columns, (patterns[active], np.arange(len(active))[:, None]), 1)
            columns[0] = 0
            square = columns.T @ columns
            square[np.diag_indices(len(active))] += 1e-9  # patterns may depend on each other
            aim = np.linalg.solve(square, columns.T @ histogram)
            if (aim >= 0).all():
                counts[active] = aim
                break
            active = active[aim >= 0]
    return counts


class _Sequences:
    """Kinds of sequences under way: how many of each, and what they hold."""

    def __init__(self, size: int):
        self.size, self.by_room = size, defaultdict(list)

    def add(self, count: int, contents: tuple[tuple[int, int], ...]) -> None:
        """``contents`` are pairs of a length and how many documents have it."""
        room = self.size - sum(length * each for length, each in contents)
        self.by_room[room].append((count, contents))

    def fill(self, length: int, count: int) -> None:
        """Put ``count`` documents of one length where they fit best."""
        while count:
            room = next((room for room in range(length, self.size) if self.by_room.get(room)), None)
            if room is None:
                each = min(count, self.size // length)
                self.add(count // each, ((length, each),))
                count %= each
                continue
            sequences, contents = self.by_room[room].pop()
            each = min(count, room // length)
            filled = min(sequences, count // each)
            if filled < sequences:
                self.by_room[room].append((sequences - filled, contents))
            self.add(filled, (*contents, (length, each)))
            count -= filled * each


def plan_slots(histogram: np.ndarray) -> Slots:
    """Pack documents into sequences. ``histogram[n]`` is the number of
    documents of ``n`` tokens, for 1 up to the length of a sequence."""
    size = len(histogram) - 1
    left = np.array(histogram, dtype=np.int64)
    left[0] = 0
    sequences = _Sequences(size)
    if left[size]:
        sequences.add(int(left[size]), ((size, 1),))
        left[size] = 0
    patterns = exact_patterns(np.flatnonzero(left), size)
    repeats = np.rint(fit_repeats(patterns, FITTED * left)).astype(np.int64) if len(patterns) else np.zeros(0, dtype=np.int64)
    for pattern in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)].tolist():
        lengths, each = np.unique(patterns[pattern][patterns[pattern] > 0], return_counts=True)
        count = int(min(repeats[pattern], (left[lengths] // each).min()))
        if count:
            sequences.add(count, tuple(zip(lengths.tolist(), each.tolist())))
            left[lengths] -= count * each
    for length in np.flatnonzero(left)[::-1].tolist():
        sequences.fill(length, int(left[length]))

    slots, used, sequence = [], np.zeros(size + 1, dtype=np.int64), 0
    for kinds in sequences.by_room.values():
        for count, contents in kinds:
            offset = 0
            for length, each in contents:
                slots.append((length, used[length], each, sequence, offset))
                used[length] += count * each
                offset += length * each
            sequence += count
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)
    return Slots(*table.T)
