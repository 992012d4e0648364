"""Fuzzy match keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word lies within three bits of exactly one codeword. If two words differ in at most two
bits, a word halfway between them decodes to a codeword within four bits of both. So the codewords
within four bits of a word, of which there are one or six, are keys that tolerate two bit errors.

A fingerprint has three segments. A *layout* specifies how each contributes to a key: by its nearby
codewords (``~`` or ``*``), by its exact bits (``=``) or not at all (``.``). With at most four
errors, either no segment has more than two, or one has three or more, which leaves one segment
intact and at most one error in the third. Covering both cases takes about 180 keys of 33 to 36 bits.

A *route* is a key without its ``*`` segment and serves as the shuffle key. Fingerprints that share
a key also share its route, and each has only about 30 routes. Only routes are therefore shuffled,
and they are expanded into full keys after the shuffle.
"""

import math
from itertools import combinations

import numpy as np

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_TOLERATED_ERRORS = {"=": 0, "~": 2, "*": 2, ".": _WORD_BITS}
# For each Hamming distance, at least one layout matches any distribution of errors across segments.
_LAYOUTS_BY_DISTANCE = {
    4: ("=*.", "=.*", "*=.", ".=*", "*.=", ".*=", "~~*"),
    5: ("~*.", ".~*", "*.~"),
    8: ("~..", ".~.", "..~"),
}
_MAX_CODEWORDS = 6


class GolayKeys:
    """Generates keys such that fingerprints within ``max_distance`` bits share at least one.

    ``route_share`` is an upper bound on the expected fraction of unrelated fingerprints per route.
    """

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= max(_LAYOUTS_BY_DISTANCE):
            raise ValueError(
                f"max_distance must be between 0 and {max(_LAYOUTS_BY_DISTANCE)}"
            )
        self.max_distance = max_distance
        radius = min(
            distance for distance in _LAYOUTS_BY_DISTANCE if distance >= max_distance
        )
        self._layouts = _LAYOUTS_BY_DISTANCE[radius]
        self._routes = sorted({layout.replace("*", ".") for layout in self._layouts})
        self.route_share = max(map(_expected_collision_rate, self._routes))
        self._checks = _syndromes(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
        self._corrections = _corrections()

    def nearby_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return indices of codewords within 4 bits of each word, nearest first, padded with -1."""
        indices = words >> _CHECK_BITS
        corrections = self._corrections[
            self._checks[indices] ^ (words % (1 << _CHECK_BITS))
        ]
        return np.where(corrections < 0, -1, indices[:, None] ^ corrections)

    def routes(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of all routes and the fingerprint each one belongs to."""
        segments = _split_segments(fingerprints)
        routes = []
        row_indices = []
        for route_idx, layout in enumerate(self._routes):
            row_idx = np.arange(len(fingerprints))
            route = np.zeros_like(fingerprints)
            for mode, bits in zip(layout, segments):
                if mode == "=":
                    route = route << _WORD_BITS | bits[row_idx]
                elif mode == "~":
                    route, prefix_idx = self._extend(route, bits[row_idx])
                    row_idx = row_idx[prefix_idx]
            routes.append(route * len(self._routes) + route_idx)
            row_indices.append(row_idx)
        return np.concatenate(routes), fingerprints[np.concatenate(row_indices)]

    def keys(
        self, routes: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand :meth:`routes` into full keys, returned with the index of each key's route."""
        segments = _split_segments(fingerprints)
        keys = []
        row_indices = []
        for layout_idx, layout in enumerate(self._layouts):
            row_idx = np.flatnonzero(
                routes % len(self._routes) == self._route_number(layout)
            )
            key, prefix_idx = self._extend(
                routes[row_idx], segments[_key_segment_index(layout)][row_idx]
            )
            keys.append(key * len(self._layouts) + layout_idx)
            row_indices.append(row_idx[prefix_idx])
        return np.concatenate(keys), np.concatenate(row_indices)

    def meeting_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return one canonical shared key per close pair, so each pair is emitted only once."""
        segments = _split_segments(np.minimum(left, right))
        differences = _split_segments(left ^ right)
        errors = [np.bitwise_count(difference) for difference in differences]
        midpoint_codewords = [
            self.nearby_codewords(bits ^ (difference & -difference))[:, 0]
            for bits, difference in zip(segments, differences)
        ]
        matches, keys = [], []
        for layout_idx, layout in enumerate(self._layouts):
            route = np.zeros_like(left)
            for mode, bits, codeword in zip(layout, segments, midpoint_codewords):
                if mode == "=":
                    route = route << _WORD_BITS | bits
                elif mode == "~":
                    route = route << _INDEX_BITS | codeword
            route = route * len(self._routes) + self._route_number(layout)
            key = route << _INDEX_BITS | midpoint_codewords[_key_segment_index(layout)]
            keys.append(key * len(self._layouts) + layout_idx)
            matches.append(
                np.all([n <= _TOLERATED_ERRORS[m] for m, n in zip(layout, errors)], 0)
            )
        return np.select(matches, keys, -1)

    def _extend(
        self, prefixes: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append each nearby codeword to its word's prefix. Also return the prefix indices."""
        nearby = self.nearby_codewords(words)
        prefix_idx, candidate_idx = np.nonzero(nearby >= 0)
        return (
            prefixes[prefix_idx] << _INDEX_BITS | nearby[prefix_idx, candidate_idx],
            prefix_idx,
        )

    def _route_number(self, layout: str) -> int:
        return self._routes.index(layout.replace("*", "."))


def _key_segment_index(layout: str) -> int:
    """Return the segment that expands a route into keys. Single-segment layouts reuse theirs."""
    return layout.index("*" if "*" in layout else "~")


def _expected_collision_rate(route: str) -> float:
    fuzzy_rate = (_MAX_CODEWORDS / 2**_INDEX_BITS) ** route.count("~")
    return fuzzy_rate / math.prod(
        2**width for mode, (_, width) in zip(route, _SEGMENTS) if mode == "="
    )


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute the polynomial remainder of each word modulo the generator."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _corrections() -> np.ndarray:
    """Map each syndrome to index XOR masks for errors of up to four bits, lowest weight first."""
    patterns = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    table = np.full((1 << _CHECK_BITS, _MAX_CODEWORDS), -1)
    entry_counts = np.zeros(len(table), int)
    for error, syndrome in zip(errors, _syndromes(errors)):
        table[syndrome, entry_counts[syndrome]] = error >> _CHECK_BITS
        entry_counts[syndrome] += 1
    return table
