"""Prefix, length, positional and suffix filters for the Jaccard join on the sets of one tile.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each set is represented by its size and the shingles that also occur in other documents, rarest first.
The omitted shingles would sort before all of these and can never be part of an intersection.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from colsieve.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

_SUFFIX_PARTS = 8


class JaccardBounds:
    """Size and overlap bounds for a Jaccard threshold, computed in exact integer arithmetic."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1: {threshold}"
            )
        self.share = Fraction(threshold).limit_denominator(10**6)
        self.pair_share = self.share / (1 + self.share)

    def smallest_partner(self, size):
        """Return the minimum size of, and overlap with, any set similar to one of this size."""
        return -(-size * self.share.numerator // self.share.denominator)

    def least_overlap(self, size, other_size):
        """Return the minimum overlap for two sets of these sizes to be similar."""
        return -(
            -(size + other_size)
            * self.pair_share.numerator
            // self.pair_share.denominator
        )


class PrefixIndex:
    """Inverted index over the prefixes of sets, which must be in ascending order of size."""

    def __init__(
        self,
        sizes: np.ndarray,
        shared: np.ndarray,
        offsets: np.ndarray,
        bounds: JaccardBounds,
    ):
        self._sizes, self._bounds = sizes, bounds
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._owner = segment_ids(np.diff(offsets))
        vocabulary, self._shingle = np.unique(shared, return_inverse=True)
        self._held = np.zeros(len(vocabulary), bool)
        self._by_owner = self._owner * len(vocabulary) + self._shingle

        # An indexed set is only probed by sets at least as large, so a shorter prefix is enough.
        prefix_lengths = np.diff(offsets) - bounds.least_overlap(sizes, sizes) + 1
        prefix_positions = concat_ranges(self._starts, np.maximum(prefix_lengths, 0))
        self._postings = prefix_positions[
            np.argsort(self._shingle[prefix_positions], kind="stable")
        ]
        self._by_shingle = (
            self._shingle[self._postings] * len(sizes) + self._owner[self._postings]
        )

    def similar_pairs(self, sides: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield both set indices and the overlap, once per similar pair whose ``sides`` differ."""
        for probe in range(1, len(self._sizes)):
            matches = self._candidates(probe)
            matches = matches[:, sides[matches[0]] != sides[probe]]
            for bound_fn in (
                self._positional_bound,
                self._suffix_bound,
                self._suffix_overlap,
            ):
                candidates, prefix_overlap, probe_starts, candidate_starts = matches
                if not len(candidates):
                    break
                overlap = prefix_overlap + bound_fn(
                    probe, candidates, probe_starts, candidate_starts
                )
                min_overlap = self._bounds.least_overlap(
                    self._sizes[probe], self._sizes[candidates]
                )
                matches = matches[:, overlap >= min_overlap]
                overlap = overlap[overlap >= min_overlap]
            else:
                yield np.full(len(overlap), probe), matches[0], overlap

    def _candidates(self, probe: int) -> np.ndarray:
        """Find the earlier sets that pass the length filter and match the probe's prefix.

        The result has four rows: the candidate indices, their prefix overlaps, and the suffix start
        positions (just after the last matching shingle) in the probe and in the candidate.
        """
        min_size = self._bounds.smallest_partner(self._sizes[probe])
        prefix = np.arange(self._starts[probe], self._ends[probe] - min_size + 1)
        keys = self._shingle[prefix] * len(self._sizes)
        starts = self._by_shingle.searchsorted(
            keys + self._sizes.searchsorted(min_size)
        )
        counts = self._by_shingle.searchsorted(keys + probe) - starts
        probe_pos = np.repeat(prefix, counts)
        candidate_pos = self._postings[concat_ranges(starts, counts)]
        matched_sets = self._owner[candidate_pos]
        last_hit = np.zeros(probe, np.int64)
        np.maximum.at(last_hit, matched_sets, np.arange(len(matched_sets)))
        overlap = np.bincount(matched_sets)
        candidates = np.flatnonzero(overlap)
        last_hit = last_hit[candidates]
        return np.array(
            [
                candidates,
                overlap[candidates],
                probe_pos[last_hit] + 1,
                candidate_pos[last_hit] + 1,
            ]
        )

    def _positional_bound(
        self, probe, candidates, probe_starts, candidate_starts
    ) -> np.ndarray:
        """Bound the suffix overlap by the length of the shorter suffix."""
        return np.minimum(
            self._ends[probe] - probe_starts, self._ends[candidates] - candidate_starts
        )

    def _suffix_bound(
        self, probe, candidates, probe_starts, candidate_starts
    ) -> np.ndarray:
        """Split both suffixes at the same pivot shingles and sum the per-segment overlap bounds."""
        start = self._starts[probe]
        end = self._ends[probe]
        pivots = start + (end - start) * np.arange(1, _SUFFIX_PARTS) // _SUFFIX_PARTS
        keys = candidates[:, None] * len(self._held) + self._shingle[pivots]
        probe_lengths = _part_lengths(
            probe_starts, pivots, np.full(len(candidates), end)
        )
        candidate_lengths = _part_lengths(
            candidate_starts, self._by_owner.searchsorted(keys), self._ends[candidates]
        )
        return np.minimum(probe_lengths, candidate_lengths).sum(axis=1)

    def _suffix_overlap(
        self, probe, candidates, probe_starts, candidate_starts
    ) -> np.ndarray:
        """Compute the exact suffix overlap (the verification step)."""
        probe_shingles = self._shingle[probe_starts.min() : self._ends[probe]]
        lengths = self._ends[candidates] - candidate_starts
        self._held[probe_shingles] = True
        in_probe = self._held[self._shingle[concat_ranges(candidate_starts, lengths)]]
        self._held[probe_shingles] = False
        return segment_sums(in_probe, lengths_to_offsets(lengths))


def _part_lengths(
    starts: np.ndarray, split_points: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    starts, ends = starts[:, None], ends[:, None]
    return np.diff(np.hstack([starts, np.maximum(split_points, starts), ends]))
