from collections import Counter

import numpy as np
import pytest

from nextshelf.llm import fingerprints
from nextshelf.llm.kernels.blocks import Words


@pytest.mark.parametrize("fan_out", [fingerprints.MAX_FAN_OUT, 7])
def test_hot_fingerprint_is_chained_regardless_of_fan_out(spark, monkeypatch, fan_out):
    def hash_unigrams(texts):
        hashes, counts = Words.of(texts).window_hashes(1)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        return hashes, row_indices, np.zeros_like(row_indices)

    monkeypatch.setattr(fingerprints, "MAX_FAN_OUT", fan_out)
    text_expr = "concat('everywhere own', id, ' pair', id % 500) AS text"
    texts_df = spark.range(0, 1_000, 1, 4).selectExpr("id AS key", text_expr)
    links = fingerprints.link_shared_fingerprints(
        texts_df, hash_unigrams, n_bytes=30_000
    ).collect()

    shared_with_earlier = Counter()
    shared_with_later = Counter()
    for link in links:
        assert link.earlier_key < link.key
        shared_with_earlier[link.key] += link.n_shared
        shared_with_later[link.earlier_key] += link.n_shared
    assert shared_with_earlier == {key: 1 + (key >= 500) for key in range(1, 1_000)}
    assert max(shared_with_later.values()) <= 3
