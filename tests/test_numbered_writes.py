"""Each stored row gets a write sequence number based on the folder it was written to."""

from reelmill.sinks.folder import FolderTable
from tests.support import assert_rows_equal, create_df, get_physical_plan


def test_numbers_writes_without_per_row_path_regex(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "2024-05" / "7-day loads"), "9-ratings")
    table.replace(create_df(spark, [("gone",)], "name STRING"))
    table.replace(create_df(spark, [("whole",)], "name STRING"))
    table.append(create_df(spark, [("added",)], "name STRING"))
    assert "regexp" not in get_physical_plan(table.read_numbered())
    assert_rows_equal(table.read_numbered(), [("whole", 0), ("added", 1)])
