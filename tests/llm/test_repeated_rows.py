import pytest

from ordertide.llm import exact_dedup, near_duplicates


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, near_duplicates.drop_near_duplicates])
def test_repeated_ids_lose_copies_only(spark, drop):
    """Made-up texts: id 2 has a copy of the text of id 1 and one of its own."""
    one, two, three = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, one, "x"), (2, one, "x"), (2, two, "y"), (3, three, "z")]
    for table in (rows, rows * 2):
        left = drop(spark.createDataFrame(table, "doc_id long, text string, row string"))
        assert left.columns == ["doc_id", "text", "row"]
        found = sorted((r.text, r["row"]) for r in left.collect())
        assert found == [(one, "x"), (two, "y"), (three, "z")]
