"""Hand-typed cells, page markup and stored payloads. The broken samples are made up for the tests."""

import json
from datetime import date

from pyspark.sql.functions import col, split

from cutline.functions import markup, text
from cutline.operators import signals
from cutline.settings import SignalSettings
from cutline.sources import payloads
from tests.contest import aired, search_payload, page
from tests.support import index_by_key, records, response, table


def evaluate_expression(spark, expression, cases) -> dict:
    df = spark.createDataFrame([(case,) for case in cases], "cell string")
    return dict(df.select("cell", expression(col("cell"))).collect())


def test_only_plain_decimals_parse_as_scores(spark):
    valid_cases = {"7": 7, " 7.25 ": 7.25, "-0.5": -0.5, "+.5": 0.5, "8.": 8, "007": 7}
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "+",
            "N/A",
            "NaN",
            "8,5",
            "1e1",
            "1.2.3",
            "7\n",
            "\t7",
            "٧",
            "7d",
            "- 7",
        ]
    )
    assert (
        evaluate_expression(spark, text.mark, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_scores_are_summed_exactly(spark):
    expected = {
        "0.1 0.2": 0.3,
        "7.3333 6.3333 N/A 6.3334": 20,
        "N/A tbd": None,
        "0 0": 0,
        "1 -1": 0,
    }
    assert (
        evaluate_expression(
            spark, lambda cells: text.sum_of_marks(split(cells, " ")), expected
        )
        == expected
    )


def test_announced_week_is_extracted(spark):
    expected = {
        "Eliminated Week 3": 3,
        "Week\t 04 or Week 5": 4,
        "Week3": None,
        "week 3": None,
        "Week 99999999999": None,
    }
    assert evaluate_expression(spark, text.announced_week, expected) == expected


def test_markup_is_stripped(spark):
    expected = {
        "[[Ann (host)|Ann]]<br />[[Ben]]": "Ann Ben",
        "One&nbsp; {{flag|2}} <!-- {{ -->Two": "One Two",
        "A<REF name='x/y'/>B<ref>C</Ref>D": "ABD",
        "{{outer|{{inner}} rest}}": "rest}}",
        "$1 \\ <!-- open": "$1 \\ <!-- open",
    }
    assert evaluate_expression(spark, markup.clean_markup, expected) == expected


def test_dates_are_parsed_or_left_null(spark):
    valid_dates = [
        "{{ START date and age | 2012 | 03 | 9 |df=y}}",
        "May 1, 1999 {{End date|2012|3|9}} {{End date|2013|1|1}}",
        "March 9, 2012",
        "[[March 9]],<br>[[2012 on screen|2012]]",
        "9 March 2012 <!-- checked -->",
        "2012-03-09",
    ]
    invalid_dates = [
        "",
        "present",
        "Mar 9, 2012",
        "March 32, 2012",
        "2012-3-9",
        "2012",
        "0000-01-01",
        "{{Start date|2011|2|29}} 2012-03-09",
    ]
    pages = [
        {"season": n, "page_title": value, "payload": aired(value, "2030-01-01")}
        for n, value in enumerate(valid_dates + invalid_dates)
    ]
    windows = index_by_key(
        signals.season_windows(table(spark, "season_pages", pages), SignalSettings()),
        "page_title",
    )
    assert {value: row["first_aired"] for value, row in windows.items()} == {
        **dict.fromkeys(valid_dates, date(2012, 3, 9)),
        **dict.fromkeys(invalid_dates),
    }
    assert {row["window_end"] for row in windows.values()} == {date(2025, 12, 31), None}


def test_duplicate_infobox_fields_keep_first_occurrence(spark):
    lines = "|Host=\r\n| host = Second\n | indented = no\n| two words = no\n|net_2 =  a = b \r\n"
    pages = [
        {"season": 1, "payload": page(lines, "content")},
        {"season": 2, "payload": page(lines)[:-3]},
    ]
    fields_df = signals.infobox_fields(table(spark, "season_pages", pages)).select(
        "season", "field_name", "raw_value"
    )
    assert sorted(fields_df.collect()) == [(1, "host", ""), (1, "net_2", "a = b")]


def test_search_results_drop_malformed_json(spark):
    valid_payloads = {
        "object": search_payload("A"),
        "padded": f" {search_payload('A')}\n",
        "other shape": '{"query": "none"}',
        "list": "[]",
    }
    malformed_payloads = {
        "cut": search_payload("A")[:-1],
        "trailing": search_payload("A") + " <p>",
        "twice": search_payload("A") * 2,
        "single quotes": search_payload("A").replace('"', "'"),
        "empty": "",
        "null": None,
    }
    responses_df = table(
        spark,
        "api_responses",
        [
            response("search_name", *case)
            for case in (valid_payloads | malformed_payloads).items()
        ],
    )
    actual = {
        row["subject"]: row["titles"]
        for row in records(payloads.search_results(responses_df))
    }
    assert actual == {
        "object": ["A"],
        "padded": ["A"],
        "other shape": None,
        "list": None,
    }


def test_census_response_with_non_array_row_is_rejected(spark):
    header = ["NAME", "P1_001N", "state"]
    row = ["Ohio", "12", "39"]
    tables = [
        [header, row, "text"],
        [header, None, row],
        [header, {"a": 1}, row],
        header,
        [header, row],
    ]
    responses = [response("census", None, json.dumps(rows)) for rows in tables]
    census_df = payloads.census_rows(table(spark, "api_responses", responses)).orderBy(
        "response_id"
    )
    assert [row["status"] for row in records(census_df)] == ["rejected"] * 4 + ["ok"]
