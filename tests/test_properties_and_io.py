"""Property checks of the text rules, and round trips of the file formats."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast import queries as q
from hoopcast.functions import parse_minutes
from hoopcast.operators import features as feat
from hoopcast.sources.feeds import read_feed

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def minutes_rule(raw):
    """The minutes rule in plain Python, written from its description."""
    if raw is None:
        return None
    text = raw.strip(" \t\n\r\f\v")
    if text == "" or text.lower() == "nan":
        return None
    if ":" in text:
        head, tail = text.split(":", 1)
        if NUMBER.fullmatch(head) and NUMBER.fullmatch(tail):
            return float(head) + float(tail) / 60.0
        return None
    return float(text) if NUMBER.fullmatch(text) else None


minutes_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789:.+- \tnaNDPTMS", max_size=9),
    st.builds(lambda m, s, pad: f"{pad}{m}:{s:02d}{pad}", st.integers(0, 60),
              st.integers(0, 99), st.sampled_from(["", " ", "\t", " \t"])))


@settings(max_examples=25, deadline=None)
@given(st.lists(minutes_text, min_size=1, max_size=60))
def test_minutes_parser_follows_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    got = {r.i: r.m for r in df.select("i", parse_minutes("raw").alias("m")).collect()}
    for i, v in enumerate(values):
        want = minutes_rule(v)
        if want is None:
            assert got[i] is None, repr(v)
        else:
            assert got[i] is not None and abs(got[i] - want) < 1e-9, repr(v)


def test_json_feed_keeps_corrupt_records(spark):
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    good = {"id": 1, "abbreviation": "ABC", "full_name": "Made Up Team", "city": "Nowhere",
            "year_founded": 1990}
    with open(f"{folder}/team_feed.json", "w") as out:
        out.write(json.dumps(good) + "\n")
        out.write("{not json\n")
    df = read_feed(spark, folder, "team_feed", "json", with_corrupt_column=True)
    rows = df.collect()
    assert len(rows) == 2
    assert sum(r["_corrupt_record"] is not None for r in rows) == 1
    assert [r.full_name for r in rows if r.id == 1] == ["Made Up Team"]


def test_feature_results_ignore_partitioning(spark, sf_small):
    base = q.rolling_points(spark, sf_small)
    feeds = q.Feeds.load(spark, sf_small)
    games, lines, _ = q.stored_state(feeds)
    shuffled = feat.with_form_windows(feat.game_context(
        lines.repartition(13, F.rand(seed=5)), games.repartition(3))).select(*base.columns)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0
