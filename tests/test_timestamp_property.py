"""The lenient timestamp rule against a plain-Python statement of it, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.timestamps import LENIENT_PREFIX, is_strict_timestamp_text, lenient_timestamp

_PREFIX = re.compile(LENIENT_PREFIX)
_STRICT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def expected_parse(text: str | None) -> dt.datetime | None:
    """The rule in plain Python: a leading y-M-d H:m:s prefix naming a real date and time."""
    if text is None:
        return None
    m = _PREFIX.match(text)
    if not m:
        return None
    date_part, time_part = m.group(1).split(" ")
    y, mo, d = (int(x) for x in date_part.split("-"))
    h, mi, s = (int(x) for x in time_part.split(":"))
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def _field(lo: int, hi: int, widths=(1, 2)):
    return st.tuples(st.integers(lo, hi), st.sampled_from(widths)).map(lambda t: str(t[0]).zfill(t[1]))


candidate = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, tail: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{tail}",
        st.integers(1000, 2999).map(str),
        _field(0, 13),
        _field(0, 32),
        st.sampled_from([" ", " ", "T", "  "]),
        _field(0, 25),
        _field(0, 61),
        _field(0, 61),
        st.sampled_from(["", "", " -03", "x", "9", ".123", " UTC"]),
    ),
    st.text(alphabet="0123456789-: Tn/a", max_size=22),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(candidate, min_size=1, max_size=60))
def test_lenient_parse_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select(
        "i",
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), lenient_timestamp("s").cast("timestamp_ntz")).alias("t"),
        is_strict_timestamp_text("s").alias("strict"),
    ).collect()
    for r in rows:
        text = texts[r.i]
        assert r.t == expected_parse(text), text
        assert r.strict == (None if text is None else bool(_STRICT.fullmatch(text))), text
