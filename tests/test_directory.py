"""Reading names out of directory pages. All markup here is made up for the tests."""

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placewise.config import Directory
from placewise.functions import html_items
from placewise.functions.html_items import page_items
from placewise.jobs.common import open_run
from placewise.sources.directory import (
    parse_city_pages,
    harvest,
    listed_names,
    generate_page_urls,
    filter_contiguous_pages,
    get_latest_state_pages,
)
from tests.helpers import stored_plans, table
from tests.odd_tables import START, build_page_html, url
from tests.plain import files as plain

CARD_HEADER_TAG = '<div class="card-header">'
HTML_FRAGMENTS = [
    CARD_HEADER_TAG,
    "<DIV id='a>b' Class = 'x card-header'>",
    "<div class=card&#45;header>",
    '<div class="card-header-ad" title="class=card-header">',
    '<div class="card-header"/>',
    "<div class=card-header data-url=/centro/>",
    *"<div> </div> <strong> </STRONG> <strong/> <p> </p> <em> </em> <br> </br>".split(),
    f"<!-- {CARD_HEADER_TAG}<strong> -->",
    f"<script>if (a<b) '{CARD_HEADER_TAG}<strong>'</script>",
    "<!DOCTYPE html>",
    *["Centro", " ", "\n", "&nbsp;", "S&atilde;o", "&#186;", "a &amp; b", "1 < 2", ">"],
]


@pytest.mark.parametrize(
    ("html", "items"),
    [
        (
            f"{CARD_HEADER_TAG}<strong> São <em>Bento</em> </strong><strong>novo</strong></div>",
            ["São Bento"],
        ),
        (f"{CARD_HEADER_TAG}</div><strong>fora</strong>", [None]),
        (f"<li>{CARD_HEADER_TAG}<strong>aberto</li>depois", ["aberto"]),
        (f"{CARD_HEADER_TAG}{CARD_HEADER_TAG}<strong>ambos", ["ambos", "ambos"]),
        (f"{CARD_HEADER_TAG}<strong>corte</str", ["corte"]),
        (f"{CARD_HEADER_TAG}<strong>a<!-- sem fim", ["a"]),
        (f"{CARD_HEADER_TAG}<strong></strong>", [""]),
    ],
)
def test_page_items(html, items):
    assert page_items(html) == items


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_page_items_agree_with_a_document_tree(html):
    assert page_items(html) == plain.page_items(html)


def test_a_run_of_pages_ends_at_the_first_break(spark, either_plan):
    pages = {"full": [1, 2, 3], "gap": [1, 3, 4], "late": [2, 3], "long": range(1, 300)}
    rows = [(place, page, ["x"]) for place in pages for page in pages[place]]
    rows += [
        ("empty", 1, [None]),
        ("empty", 2, []),
        ("empty", 3, ["x"]),
        ("full", None, ["x"]),
    ]
    pages = table(spark, rows, "place string, page int, items array<string>")
    counts = filter_contiguous_pages(pages, ["place"]).groupBy("place").count()
    assert dict(counts.collect()) == {"full": 3, "gap": 1, "long": 299, "empty": 1}


def test_a_url_template_needs_slug_and_page():
    with pytest.raises(ValueError, match="once each"):
        Directory("https://directory.example/{slug}/")


@pytest.mark.parametrize("state", ["{state}", "sp"])
def test_another_directory_layout(spark, state):
    directory = Directory(
        "http://lista.example/p{page}?{slug}+" + state, "sp", "li", "item", "a"
    )
    urls = generate_page_urls(
        table(spark, [("sao  jose",)], "city_key string"), 2, directory
    )
    first, second = (row.url for row in urls.orderBy("page").collect())
    assert second == "http://lista.example/p2?sao--jose+sp"

    ddl = "fetch_id bigint, url string, fetched_at timestamp_ntz, html string"
    fetches = table(spark, [(1, first, START, "<li class=item><a>Centro</a>")], ddl)
    assert harvest(fetches, directory).collect() == [
        ("sp", "sao--jose", 1, 0, "Centro")
    ]


def test_only_wanted_pages_are_parsed_after_one_shuffle(
    spark, odd, monkeypatch, either_plan
):
    def refusing(html, directory):
        if any(name in html for name in ("Eldorado", "Antigo", ">centro<")):
            raise ValueError(
                "A page of another city or state, or an old fetch, was parsed."
            )
        return page_items(html, directory)

    # Under the library's name, the function travels to the tasks with the library's own code.
    refusing.__module__ = html_items.__name__
    monkeypatch.setattr(html_items, "page_items", refusing)
    with stored_plans() as plans:
        names = {row.name for row in open_run(spark, odd.folder).listed_names.collect()}
    assert names == set(odd.neighbourhoods)
    assert len(re.findall(r"\) Exchange\nInput .*\bhtml#", "".join(plans))) == 1


def get_html_scan(plans):
    """The description of the one scan that reads the pages' HTML."""
    (scan,) = filter(
        re.compile("ReadSchema: .*html").search, "\n\n".join(plans).split("\n\n")
    )
    return scan


def test_the_url_prefix_reaches_the_scan_that_reads_html(
    spark, odd, configure, either_plan
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    with stored_plans() as plans:
        open_run(spark, odd.folder).listed_names.count()
    assert "StringStartsWith(url,https://directory.example/mg/)" in get_html_scan(plans)


def read_urls(path):
    return pq.ParquetFile(path).read(["url"])["url"].to_pylist()


def test_any_partitions_prune_even_under_clashing_names(spark, tmp_path):
    rows = [
        (1, url("ipira", 1), START, build_page_html("Antigo"), "superseded", 1),
        (2, url("ipira", 1), START, build_page_html("Centro"), "done", 2),
        (3, url("ipira", 2), START, build_page_html("Tibery"), None, 2),
    ]
    ddl = "fetch_id int, url string, fetched_at timestamp_ntz, html string, state string, crawl int"
    table(spark, rows, ddl).write.parquet(
        f"{tmp_path}/crawl", partitionBy=["crawl", "state"]
    )
    fetches = spark.read.parquet(f"{tmp_path}/crawl")
    latest = get_latest_state_pages(fetches)
    next(tmp_path.glob("crawl/crawl=1/*/*.parquet")).write_text(
        "Reading this file would fail."
    )
    pages = parse_city_pages(
        table(spark, [("ipira",)], "city_key string"), fetches, latest
    )
    found = pages.select("state", "page", "items").collect()
    assert sorted(found) == [("mg", 1, ["Centro"]), ("mg", 2, ["Tibery"])]
