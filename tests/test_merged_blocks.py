"""Test that merging many small blocks into a few column-major blocks preserves a tree level's histograms."""

import numpy as np
import pytest

from wardline.functions.histograms import log_loss_derivatives, histograms
from wardline.models.binning import Block


@pytest.mark.parametrize("nodes", [[3], [3, 4, 6], [3, 4, 5, 6]])
def test_merging_blocks_preserves_histograms(nodes):
    rng = np.random.default_rng(0)
    bins = rng.integers(64, size=(20, 3_000, 5), dtype=np.uint8)
    labels = rng.integers(2, size=(20, 3_000))
    blocks = list(
        map(Block, [-1, 0] * 10, labels, bins, rng.normal(size=(20, 1, 3_000)))
    )

    def compute_histograms(block: Block) -> np.ndarray:
        weights = log_loss_derivatives(block.margins_for(0), block.labels)
        return histograms(
            block.bins, weights, 3 + block.bins[:, 0] % 4, np.array(nodes)
        )

    merged = list(Block.merged(blocks))

    assert len(merged) == 4 and all(block.bins.flags.f_contiguous for block in merged)
    for slot in (-1, 0):
        sums = [
            sum(compute_histograms(block) for block in block_list if block.slot == slot)
            for block_list in (merged, blocks)
        ]
        np.testing.assert_array_equal(*sums)
