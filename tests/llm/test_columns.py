from functools import partial

import pytest
from pyspark.sql.functions import col

from barloom.llm.columns import attach, attach_by_shuffle
from tests.compare import to_sorted_tuples
from tests.llm.corpus import get_executed_plan, make_dataframe, add_conflicting_columns


@pytest.mark.parametrize(
    "join",
    [
        attach,
        partial(attach, broadcast_bytes=0),
        partial(attach_by_shuffle, rows_per_salt=10),
    ],
    ids=["broadcast", "too large", "salted"],
)
def test_attach_returns_same_rows_for_broadcast_and_salted_joins(spark, join):
    keys = ["hot"] * 50 + [None] * 30 + ["rare", "absent"]
    df = add_conflicting_columns(
        make_dataframe(spark, list(enumerate(keys)), "id long, key string"),
        "value",
        "_hot",
        "_copy",
    )
    values_by_key = {"hot": 1, None: 2, "rare": 3, "unused": 4}
    lookup_df = make_dataframe(
        spark, list(values_by_key.items()), "name string, value long"
    )
    joined_df = join(df, col("key"), lookup_df, col("id"))
    assert joined_df.columns == df.columns
    assert to_sorted_tuples(joined_df, "id", "value", "_salt") == [
        (row_id, values_by_key.get(key), "extra") for row_id, key in enumerate(keys)
    ]
    assert ("pmod" in get_executed_plan(joined_df)) == (join is not attach)
