"""Tests that the README example runs as written."""

import re
from pathlib import Path

from tests.comparison import assert_same_rows
from tests.samples import make_df


def test_custom_source_example(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    namespace = {
        name: str(tmp_path / name)
        for name in ("SNAPSHOT_PATH", "HISTORY_PATH", "MART_PATH")
    }
    rows = [(1, "pro", None), (2, "basic", None)]
    snapshot = make_df(spark, rows, "account long, plan string, email string")
    snapshot.write.parquet(namespace["SNAPSHOT_PATH"])
    exec(example, namespace)
    assert_same_rows(namespace["fact"].select("account", "plan_id"), [(1, 2), (2, 1)])
