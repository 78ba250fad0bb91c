"""JSON Lines validation uses memory proportional to the distinct fields, not the line count."""

import re

from tests.compare import get_physical_plan
from valuesift.session import scoped_settings
from valuesift.sources.json_lines import validate_and_infer_fields


def test_infers_fields_in_first_seen_order_without_sorting_lines(
    spark, tmp_path, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_take = dataframe_cls.take

    def take_spy(df, count):
        plans.append(get_physical_plan(df))
        return original_take(df, count)

    monkeypatch.setattr(dataframe_cls, "take", take_spy)
    lines = [
        '{"z":1,"y":2}',
        '{"x":3}',
        *['{"y":1,"z":2}'] * 200,
        '{"b":1,"z":2,"a":3}',
    ]
    (tmp_path / "rows.json").write_text("\n".join(lines))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert validate_and_infer_fields(spark.read.text(str(tmp_path))) == [
            "z",
            "y",
            "x",
            "b",
            "a",
        ]
    operators = re.findall(r"^\(\d+\) (\w+)", plans[-1], re.MULTILINE)
    assert "Sort" not in operators[: operators.index("Exchange")]
