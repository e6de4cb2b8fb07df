"""Check that the README example runs and that every entry point is documented."""

import re
from pathlib import Path

from daybook.catalog import discover_entry_points

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_example_runs(spark, odd_dir, warehouse_dir):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    namespace = {"spark": spark, "source_dir": odd_dir, "warehouse_dir": warehouse_dir}
    exec(example, namespace)
    assert spark.table("deadline").count() == namespace["records"].count()


def test_every_entry_point_is_listed():
    assert set(discover_entry_points()) <= set(re.findall(r"`(\w+)`", README))
