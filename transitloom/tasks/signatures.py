"""Convert one-permutation MinHash signatures into LSH band buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def band_buckets(
    batches: Iterator[pa.RecordBatch], n_bands: int, bins_per_band: int
) -> Iterator[pa.RecordBatch]:
    """Replace each set's ``items`` (at most one per bin) with one LSH bucket per band.

    Each empty bin copies the first non-empty bin in its own random probe order, following
    Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017). This fills
    every band, so small sets are no more likely to collide by chance than large ones.
    """
    n_bins = n_bands * bins_per_band
    rng = np.random.default_rng(0)
    probe_ranks = rng.permuted(
        np.tile(np.arange(n_bins, dtype=np.int16), (n_bins, 1)), axis=1
    )
    np.fill_diagonal(probe_ranks, -1)
    multipliers = rng.integers(2**63, size=n_bins) | 1
    for batch in batches:
        buckets = []
        for row in batch["items"]:
            items = row.values.to_numpy()
            densified = items[probe_ranks[:, items % n_bins].argmin(axis=1)]
            buckets.append((densified * multipliers).reshape(n_bands, -1).sum(axis=1))
        yield batch.drop_columns("items").append_column(
            "buckets", pa.array(buckets, pa.list_(pa.int64()))
        )
