"""Near-duplicate verification by exact Jaccard similarity of full shingle sets."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from permitscape.llm.batches import lengths_to_offsets, segment_sums
from permitscape.llm.shingles import hash_words, shingle_sets


@dataclass(frozen=True)
class JaccardVerifier:
    """Matches texts whose Jaccard similarity is at least ``threshold``, using exact arithmetic."""

    threshold: Fraction
    width: int

    def reaches(self, n_shared, n_total):
        """Check whether ``n_shared`` / ``n_total`` meets the threshold, for arrays or columns."""
        return (
            n_shared * self.threshold.denominator >= n_total * self.threshold.numerator
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the full shingle set of each text."""
        return shingle_sets(*hash_words(texts), self.width)

    def listed_sets(self, texts: pa.Array) -> pa.Array:
        """Return the shingle sets as an Arrow list array."""
        sets = self.sets(texts)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    def linked_pairs(self, pairs: pa.StructArray) -> pa.Array:
        """Return whether the two texts in each struct are near duplicates."""
        is_match = []
        for left, right in zip(*map(self.sets, pairs.flatten())):
            n_shared = len(np.intersect1d(left, right, assume_unique=True))
            is_match.append(self.reaches(n_shared, len(left) + len(right) - n_shared))
        return pa.array(is_match, pa.bool_())

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Compare each ``probe`` row of a (node, component, probe, text) table with all other rows.

        Only edges that merge two components are returned, so there are fewer edges than rows.
        """
        sets = self.sets(tile["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingles, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_common = doc_freqs[shingles] > 1
        shingles, n_common = shingles[is_common], segment_sums(is_common, sizes)
        offsets = lengths_to_offsets(n_common)

        nodes = tile["node"].to_numpy()
        components = tile["component"].to_numpy().copy()
        left_nodes, right_nodes = [], []
        for row in np.flatnonzero(
            tile["probe"].to_numpy() & self.reaches(n_common, sizes)
        ):
            in_other_component = components != components[row]
            if not in_other_component.any():
                break
            in_probe = np.zeros(len(doc_freqs), bool)
            in_probe[shingles[offsets[row] : offsets[row + 1]]] = True
            n_shared = segment_sums(in_probe[shingles], n_common)
            matches = np.flatnonzero(
                in_other_component
                & self.reaches(n_shared, sizes + sizes[row] - n_shared)
            )
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[row]
            left_nodes += [nodes[row]] * len(matched_components)
            right_nodes += list(nodes[matches[first_indices]])
        return pa.table(
            {
                "left": np.array(left_nodes, np.int64),
                "right": np.array(right_nodes, np.int64),
            }
        )
