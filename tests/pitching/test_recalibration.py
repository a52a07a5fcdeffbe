import re

from moundline.operators import skew
from moundline.pitching import recalibration
from moundline.sources.tables import read_pitches_and_run_values
from tests.support.spark import get_physical_plan


def test_appearance_partition_count_scales_with_input_size(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(skew, "_SORTED_ROWS_PER_TASK", 10)
    plan = get_physical_plan(
        recalibration._steps(*read_pitches_and_run_values(spark, tiny_dir))
    )
    (num_partitions,) = re.findall(r"(\d+)\), REPARTITION_BY", plan)
    assert 250 < int(num_partitions) < 300
