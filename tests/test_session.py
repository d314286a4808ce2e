"""Session sizing rules."""

from __future__ import annotations

from salesmart.session import MIB, sizing_conf


def test_sizing_scales_with_input_and_is_capped():
    small = sizing_conf(10 * MIB)
    assert small["spark.sql.shuffle.partitions"] == "200"
    tb = sizing_conf(10 * 1024 ** 4)
    assert tb["spark.sql.shuffle.partitions"] == str(10 * 1024 ** 4 // (256 * MIB))
    huge = sizing_conf(100 * 1024 ** 4)
    assert huge["spark.sql.shuffle.partitions"] == "50000"
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 * MIB)
    assert int(huge["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) > \
        int(huge["spark.sql.adaptive.advisoryPartitionSizeInBytes"])
