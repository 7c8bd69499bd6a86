"""Fit sizes reach the fits from the jobs and the command line, and a run can end with the final lists in a database."""

import pytest

from shelfwise import cli
from shelfwise.operators import factorization as fz
from shelfwise.operators import segments as seg
from shelfwise.plans import recall
from shelfwise.sources.shop import ParquetShop


@pytest.fixture()
def fits(monkeypatch):
    """Numbers with which the two fits are called."""
    seen = {}
    als_fit, features_for_fit = fz.als_fit, seg._features_for_fit

    def watch_als(*args, **kwargs):
        seen["blocks"] = kwargs["num_blocks"], kwargs["num_item_blocks"]
        return als_fit(*args, **kwargs)

    def watch_segments(features, column, num_partitions):
        data = features_for_fit(features, column, num_partitions)
        seen["partitions"] = data.rdd.getNumPartitions()
        return data

    monkeypatch.setattr(fz, "als_fit", watch_als)
    monkeypatch.setattr(seg, "_features_for_fit", watch_segments)
    return seen


@pytest.mark.parametrize("options, expected", [([], (16, (16, 4))), (["--segment-partitions=3", "--user-blocks=5", "--item-blocks=2"], (3, (5, 2)))])
def test_command_line_sizes_reach_the_fits(spark, small_dir, scratch, fits, options, expected):
    for command in ("segment-recall", "als-recall"):
        assert cli.main([command, "--shop", small_dir, "--warehouse", scratch, *options]) == 0
    assert (fits["partitions"], fits["blocks"]) == expected


def test_elbow_takes_a_partition_count(spark, small_dir, fits):
    seg.kmeans_elbow(recall.scaled_features(ParquetShop(spark, small_dir)), ks=[2], num_partitions=5)
    assert fits["partitions"] == 5
