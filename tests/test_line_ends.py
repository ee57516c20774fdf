"""Text whose last character is a line end is not the same text without it."""

from __future__ import annotations

import pytest

from kestrel.functions.tokens import comma_tokens
from kestrel.operators.rooms import parse_capacities
from kestrel.sources.text import parse_rating_lines


@pytest.mark.parametrize("end", ["\r", "\n"])
def test_line_end_in_a_number_fails_the_job(spark, end):
    lines = spark.createDataFrame([(1, f"t,5{end}")], "line_id long, line string")
    with pytest.raises(Exception, match="malformed rating field on line_id 1"):
        parse_rating_lines(lines).collect()
    capacities = spark.createDataFrame([(1, "r", f"12{end}")], "seq long, room string, capacity string")
    with pytest.raises(Exception, match="not a decimal integer at seq 1"):
        parse_capacities(capacities).collect()


@pytest.mark.parametrize("end", ["\r", "\n"])
def test_line_end_is_a_token(spark, end):
    lines = spark.createDataFrame([(f"a,,{end}",), (f",,{end}",), (",,",)], "line string")
    found = [r.t for r in lines.select(comma_tokens(lines.line).alias("t")).collect()]
    assert found == [["a", "", end], ["", "", end], []]
