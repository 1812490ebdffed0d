import numpy as np
import pytest

from ordertide.llm import source_mix


@pytest.mark.parametrize("share", [0.1, 0.3, 0.8])
def test_every_length_keeps_its_share_of_a_large_budget(share):
    """Most long sizes are held by one document each, as in real corpora."""
    rng = np.random.default_rng(11)
    sizes, counts = np.unique(rng.lognormal(5, 1.3, 30_000).astype(int) + 1, return_counts=True)
    budget = int((sizes * counts).sum() * share)
    taken = source_mix.fill_budget(sizes, counts, budget, seed=1)
    assert (taken * sizes).sum() == budget and (taken <= counts).all()
    for low, high in ((1, 100), (100, 1000), (1000, 2000), (2000, 10**9)):
        band = (sizes >= low) & (sizes < high)
        assert taken[band].sum() / counts[band].sum() == pytest.approx(share, abs=0.02)


def test_one_huge_document_does_not_push_out_the_others():
    sizes, counts = np.array([10, 500, 5_000_000]), np.array([100_000, 2_000, 1])
    for seed in range(8):
        taken = source_mix.fill_budget(sizes, counts, 5_500_000, seed)
        assert (taken * sizes).sum() == 5_500_000
        assert taken[1] / 2_000 == pytest.approx(taken[0] / 100_000, abs=0.02)
