"""Tests for the DataFrame transformations shared by the text operators."""

import pytest

from tallywind.llm.corpus import exclude_documents
from tests.llm.texts import create_test_df, collect_rows_by_key
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("session", "join"),
    [("spark", "BroadcastHashJoin"), ("strict_spark", "ShuffledHashJoin")],
)
def test_excluded_ids_are_broadcast_only_within_threshold(request, session, join):
    spark = request.getfixturevalue(session)
    docs_df = create_test_df(
        spark, [("text", n) for n in range(6)], "text string, doc_id long"
    )
    filtered_df = exclude_documents(
        docs_df,
        create_test_df(spark, [(1, "a"), (1, "b"), (4, "c"), (None, "d"), (9, "e")]),
    )
    assert (filtered_df.columns, sorted(collect_rows_by_key(filtered_df))) == (
        docs_df.columns,
        [0, 2, 3, 5],
    )
    assert join in get_physical_plan(filtered_df)
