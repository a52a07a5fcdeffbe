import pytest

from moundline.operators.materialize import materialize
from moundline.operators.sifting import split_by_bloom_filter, drop_exact_duplicates
from tests.support.compare import assert_same_rows
from tests.support.spark import settings


@pytest.mark.parametrize(
    ("limit", "most_doubtful"), [("1m", 120), ("240", 500), ("-1", 5000)]
)
def test_bloom_filter_has_no_false_negatives(spark, limit, most_doubtful):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key", "id")
    lookup_keys = materialize(spark.range(100).selectExpr("int(nullif(id, 0)) AS key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        unmatched_df, candidates_df = split_by_bloom_filter(df, lookup_keys, ["key"])
    assert unmatched_df.filter("id < 100").isEmpty()
    assert candidates_df.count() <= most_doubtful
    assert_same_rows(unmatched_df.union(candidates_df), df)


def test_drops_only_exact_duplicates(spark):
    df = spark.range(500).selectExpr(
        "nullif(id % 450, 0) AS key", "id = 460 AS revised"
    )
    assert_same_rows(drop_exact_duplicates(df, "key"), df.distinct())
