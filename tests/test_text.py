"""Feeds, lexicon scores, vocabulary and token encoding against plain-Python readings."""

import re
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest

from tidemark.functions.text import url_host, url_parameter, url_path


def python_titles(xml):
    if xml is None:
        return []
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return []
    return [t.text or "" for item in root.iter("item") for t in item.findall("title")]


def python_tokens(text):
    return [t for t in re.split(r"[\s\u0085   -     　]+",
                                text.lower()) if t]


def test_url_parts(spark):
    urls = ["https://wire.example.test/story/ab?x=1#f", "HTTP://host.test", "host.test/a/b#frag?q=2",
            "http://h.test?utm_medium=a&medium=b", "h.test//x"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    from pyspark.sql import functions as F
    rows = df.select(url_host(F.col("u")).alias("h"), url_path(F.col("u")).alias("p"),
                     url_parameter(F.col("u"), "medium").alias("m")).collect()
    assert [(r["h"], r["p"]) for r in rows] == [("wire.example.test", "story/ab"), ("host.test", ""),
                                                ("host.test", "a/b#frag"), ("h.test", ""), ("h.test", "/x")]
    assert [r["m"] for r in rows] == [None, None, None, "b", None]


def python_links(xml):
    if xml is None:
        return []
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return []
    out = []
    for k, item in enumerate([it for it in root.iter("item") if it.find("title") is not None], start=1):
        link = item.find("link")
        if link is not None and link.text is not None:
            out.append((k, link.text.strip(" ")))
    return out


def test_url_parameter_keeps_fragment_and_first_value(spark):
    from pyspark.sql import functions as F
    urls = ["h/?page=2#top", "h/?page=&page=3", "h/?xpage=1", "page=4", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(url_parameter(F.col("u"), "page")).collect()] == ["2#top", None, None, None, None]
