"""Test that packed batches respect the size limit, need little padding and unpack to the original sequences."""

import numpy as np
import pandas as pd
import pytest

from wardline.operators.packing import pack_by_length, unpack
from wardline.operators.stays import Stays
from wardline.schema import PanelSpec

SPEC = PanelSpec("id", ("t",))


def test_packing_skewed_stays_respects_size_limit_and_round_trips(spark, any_limits):
    rng = np.random.default_rng(0)
    ids = np.repeat(np.arange(61), [1_500, *rng.integers(1, 70, 60)])
    steps = pd.DataFrame(
        {
            "id": ids,
            "t": range(len(ids)),
            "a": rng.integers(3, size=len(ids)),
            "label": ids % 2,
        }
    )
    stays = Stays.of(spark.createDataFrame(steps.sample(frac=1, random_state=0)), SPEC)

    batches = pack_by_length(
        stays, ["label"], ["a", "t"], batch_steps=100, piece_steps=45
    )

    packed = batches.toPandas()
    assert sorted(packed.batch_no) == list(range(len(packed)))
    for batch in packed.itertuples():
        values = np.array([np.stack(chunk) for chunk in batch.inputs])
        assert (
            values.shape == (len(batch.id), batch.padded_steps, 2)
            and values[:, :, 0].size <= 100
        )
        assert not values[np.arange(batch.padded_steps) >= batch.n_steps[:, None]].any()
        assert 8 * batch.n_steps.min() > 7 * batch.padded_steps
    has_capacity = (packed.id.map(len) + 1) * packed.padded_steps <= 100
    assert packed[has_capacity].padded_steps.is_unique

    chunks = unpack(batches).toPandas().sort_values(["id", "first_step"])
    np.testing.assert_array_equal(
        np.vstack(chunks.inputs.map(np.stack)), steps[["a", "t"]]
    )
    np.testing.assert_array_equal(
        chunks[["id", "label"]].to_numpy().repeat(chunks.n_steps, 0),
        steps[["id", "label"]],
    )


def test_empty_input_yields_no_batches_and_oversized_chunks_are_rejected(spark):
    stays = Stays.of(spark.createDataFrame([], "id long, t int, a double"), SPEC)
    assert pack_by_length(stays, columns=["a"]).isEmpty()
    with pytest.raises(ValueError, match="fit in a batch"):
        pack_by_length(stays, columns=["a"], batch_steps=10, piece_steps=11)
