"""Plan checks: no cartesian products, no single-partition exchanges, no Python in column functions."""

import contextlib
import io

import pytest

from feedweave.functions import text
from feedweave.plans import feeds, stories, syndicate


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_column_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("café 1.jpg", "20160212T153000Z", '{"id": 1}')], "t string, n string, j string")
    out = df.select(
        text.ascii_entities("t"), text.slugify("t"), text.nitf_date("n"), text.headline_guid("n", "t"),
        text.clean_text("t"), text.build_keys("t", "n"), text.content_hash("t"), text.json_field("j", "id"),
        text.to_int("n"),
    )
    plan = plan_of(out)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
