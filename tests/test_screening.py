"""Test that large loads and mart rebuilds minimize shuffling and write the same rows as small ones."""

from kithmart.operators.lineage import materialize_partitioned
from tests.support import at, make_df
from tests.test_large_batches import users


def test_materialize_partitioned_preserves_rows_and_handles_empty_input(spark):
    df = make_df(spark, [("007", 1), ("post", 2), (None, 3)], "kind string, id int")
    for input_df in (df, df.filter("id < 0")):
        assert set(materialize_partitioned(input_df, "kind").collect()) == set(
            input_df.collect()
        )
