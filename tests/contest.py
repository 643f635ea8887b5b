"""A hand-made contest full of awkward cases. All names, pages and damaged payloads are made up for the tests."""

import json
from datetime import date, timedelta

from tests.support import (
    DEFAULT_TIMESTAMP,
    make_estimate,
    response,
    make_score_sheet,
    make_trial,
)

NAN = float("nan")


def page(text: str, content_key: str = "*") -> str:
    return json.dumps(
        {
            "query": {
                "pages": {
                    "9": {"missing": ""},
                    "1": {"revisions": [{"slots": {"main": {content_key: text}}}]},
                }
            }
        }
    )


def aired(first_aired: str, last_aired: str) -> str:
    return page(
        f"{{{{Infobox\n| first_aired = {first_aired}\n| last_aired = {last_aired}\n}}}}"
    )


def search_payload(*titles: str | None) -> str:
    return json.dumps(
        {
            "query": {
                "search": [
                    {} if title is None else {"title": title} for title in titles
                ]
            }
        }
    )


def views(*entries: tuple) -> str:
    return json.dumps(
        {"items": [dict(zip(("timestamp", "views"), entry)) for entry in entries]}
    )


def _sheets() -> list[dict]:
    def make_attrs(partner, industry, age, state=None, country="United States") -> dict:
        return {
            "ballroom_partner": partner,
            "celebrity_industry": industry,
            "celebrity_age_during_season": age,
            "celebrity_homestate": state,
            "celebrity_homecountry_region": country,
        }

    duplicate_sheet = make_score_sheet(
        1,
        "Ben",
        "Eliminated Week 3",
        [7, " 7 "],
        0,
        [7.1, 7.2],
        **make_attrs("Pia", "Film", 41, "Ohio", "Peru"),
    )
    return [
        make_score_sheet(1, "Ann", None, 3),
        make_score_sheet(
            1,
            "Ann",
            "1st Place",
            [8, 6],
            [9, "N/A"],
            [7.2, 7.1],
            10,
            **make_attrs("Pia", "Film", 30, "New Hamshire"),
        ),
        duplicate_sheet,
        duplicate_sheet,
        make_score_sheet(
            1,
            "ann ",
            "Eliminated  Week  1 ",
            ["8,5", "+5."],
            0,
            0,
            **make_attrs("Quin", "", None, ""),
        ),
        make_score_sheet(
            1,
            "Éva",
            "Withdrew",
            9,
            ["NaN", ".5"],
            **make_attrs(None, "Song", 22, "Washington, D.C."),
        ),
        make_score_sheet(
            1,
            "Zed",
            "eliminated week 4",
            2,
            9,
            3,
            3,
            **make_attrs("Quin", "Song", 60, None, None),
        ),
        make_score_sheet(1, "Never", "Eliminated Week 1", 0, "tbd", "1e1"),
        make_score_sheet(None, "Nobody", "1st Place", 9),
        make_score_sheet(1, None, "1st Place", 9),
        # Seven eliminations in one week, followed by a week with no active contestants.
        *(
            make_score_sheet(2, f"Crowd {n}", "Eliminated Week 1", 3 + n % 3)
            for n in range(7)
        ),
        make_score_sheet(
            2, "Ann", "2nd Place", 8, 0, 8, **make_attrs("Pia", "Film", 31)
        ),
        make_score_sheet(2, "舞", "Withdrew (Eliminated Week 9)", 8, -1, 8),
        # A single contestant with no scores in the reported exit week.
        make_score_sheet(3, "Solo", "Eliminated Week 2", 5, None, 6),
        make_score_sheet(4, "Idle", "Withdrew", 0, 0),
        *(
            make_score_sheet(
                5,
                f"Five {n}",
                "Eliminated Week 1" if n < 5 else "Eliminated",
                4 + n,
                *[9] * (n > 4),
            )
            for n in range(8)
        ),
    ]


def _estimates() -> list[dict]:
    duplicate_estimate = make_estimate(1, 1, "Ann", 0.2, 0.1, 0.3)
    return [
        make_estimate(1, 1, "Ben", 0.9),
        duplicate_estimate,
        duplicate_estimate,
        make_estimate(1, 1, "Ben", NAN, 0.3, 0.1),
        make_estimate(1, 1, "Zed", 35.0),
        make_estimate(1, 1, "Éva", 0.0, 0.0, 1.0),
        make_estimate(1, 1, "ANN", 0.5),
        make_estimate(1, 1, "Ann", 0.7, mechanism="Percent"),
        make_estimate(1, 1, "Ann", 0.4, mechanism="rank"),
        *(
            make_estimate(1, 3, name, 0.0, mechanism=rule)
            for name in ("Ann", "Ben", "Zed")
            for rule in ("percent", "rank")
        ),
        make_estimate(1, 4, "Ann", 0.1, 0.05, None),
        make_estimate(1, 4, "Zed", 0.9, 0.8, 0.95),
        make_estimate(2, 3, "Ann", -1.0),
        make_estimate(3, 1, "Solo", 1.0),
        make_estimate(9, 1, "Stray", 0.5),
        *(
            make_estimate(5, 1, f"Five {n}", 0.02 * (8 - n), 0.01, 0.3)
            for n in range(8)
        ),
    ]


def _trials() -> list[dict]:
    duplicate_trial = make_trial(
        1, "Zed", uniform_winner="Ann", shocked_winner="Zed", add_winner="Ann"
    )
    return [
        duplicate_trial,
        duplicate_trial,
        make_trial(1, "Ann", uniform_winner="Ann", fixed_winner="Zed", replicate=15),
        make_trial(1, None, shocked_winner="Ann"),
        *(
            make_trial(1, name, "rank", shocked_winner="Ann", replicate=n)
            for n, name in enumerate(["Ann"] * 3, 1)
        ),
        *(
            make_trial(1, "Ann", "percent_cap", 5.0, shocked_winner="Ann")
            for _ in range(2)
        ),
        make_trial(2, "Unknown", uniform_winner="Ann", shocked_winner="舞"),
        make_trial(2, None, "percent_log"),
        make_trial(9, "Stray", shocked_winner="Stray", replicate=60),
    ]


def _predictions() -> list[dict]:
    rows = [
        *(
            ("sure", "exit", 1, n, p, y)
            for n, (p, y) in enumerate(
                [(0.0, 1), (1.0, 0), (0.5, 1), (0.5, 0), (0.2, 0)]
            )
        ),
        *(
            ("sure", "exit", 1, 9, p, y)
            for p, y in [(NAN, 1), (None, 1), (0.3, None), (1.5, 1), (0.3, 2)]
        ),
        ("sure", "exit", 2, 1, 0.4, 1),
        ("blank", "exit", 1, 1, 0.4, 0),
        *(
            ("net", "index", 1, n, p, y)
            for n, p, y in [
                (1, -2.0, -2.5),
                (1, -3.0, -2.5),
                (2, -1.0, -1.5),
                (3, NAN, 0),
            ]
        ),
        ("net", "index", 2, 1, float("inf"), 1),
        ("flat", "index", 2, 1, 0.5, 1),
    ]
    columns = ("model_name", "task", "season", "example_no", "predicted", "actual")
    predictions = [
        {"prediction_id": i, "pass_no": 1, **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    ]
    return predictions + predictions[:2]


def _submitted() -> list[dict]:
    columns = (
        *(
            "week",
            "celebrity_name",
            "exit_type",
            "elimination_week",
            "exit_week_inferred",
            "last_active_week",
        ),
        *(
            "active_flag",
            "eliminated_this_week",
            "withdrew_this_week",
            "judge_score_pct",
            "n_active",
        ),
    )
    rows = [
        (1, "Fine", "eliminated", 1, 1, 1, True, True, False, 0.5, 2),
        (1, "Swapped", "withdrew", None, 1, 1, True, True, None, 0.5, 2),
        (2, "Early", "eliminated", 2, 3, 3, True, True, False, NAN, 3),
        (2, "Early", "eliminated", 2, 3, 3, True, True, False, 0.4, 2),
        (2, "Stays", "unknown", None, None, 3, True, False, True, None, None),
        (3, "Stays", "withdrew", None, 3, 2, False, None, None, None, None),
    ]
    return [{"season": 20, **dict(zip(columns, row))} for row in rows]


def _responses() -> list[dict]:
    census = [
        ["state", "NAME", "P1_001N"],
        ["7", "Ohio", "0012"],
        ["123", None, "5"],
        [None, "Ohio", "6"],
    ]
    views_response = response(
        "views",
        "Ann (dancer)",
        views(("2016030100", 1), ("2016030100", 2), ("2016023000", 3), ("2016030200",)),
    )
    return [
        response("search_show", "Ann", search_payload("Stale")),
        response(
            "search_show",
            "Ann",
            search_payload("The TWIRLHOUSE cup", None, "", "Ann (dancer)"),
        ),
        response("search_show", "Ann", search_payload("Cut off")[:-2]),
        response("search_show", "Ann", search_payload("Refused"), status=503),
        response("search_show", "Ben", search_payload("Superseded")),
        response("search_show", "Ben", "{}"),
        response("search_name", "Ben", search_payload("Ann (dancer)")),
        response("search_name", "Zed", search_payload("Zed")),
        response("search_name", "Solo", search_payload("Solo")),
        response("search_name", None, search_payload("Nobody")),
        views_response,
        views_response,
        response("views", "Zed", views(("2016030112", 5), ("2001010100", 5))),
        response("views", None, views(("2016030100", 5))),
        response("census", None, json.dumps(census)),
        response("census", None, json.dumps(census), status=None),
        *(
            response("census", None, json.dumps(invalid_payload))
            for invalid_payload in (
                census[:1],
                [*census, ["1", "Short"]],
                {"error": "x"},
                [],
            )
        ),
        response("census", None, json.dumps([census[0], ["1", "Ohio", "12.5"]])),
        response("census", None, json.dumps(census)[:-1]),
        response("census", None, None),
    ]


def _page_views() -> list[dict]:
    rows = [
        (1, date(2016, 3, 1), 10, DEFAULT_TIMESTAMP),
        (2, date(2016, 3, 1), 20, DEFAULT_TIMESTAMP),
        (3, date(2016, 3, 1), 99, DEFAULT_TIMESTAMP - timedelta(hours=1)),
        (2, date(2016, 3, 2), None, DEFAULT_TIMESTAMP + timedelta(hours=1)),
        (1, date(2016, 2, 23), 4, DEFAULT_TIMESTAMP),
        (1, date(2016, 2, 22), 1000, DEFAULT_TIMESTAMP),
        (1, date(2015, 6, 30), 1000, DEFAULT_TIMESTAMP),
    ]
    columns = ("fetch_id", "view_date", "view_count", "fetched_at")
    return [
        {"article": "Ann (dancer)", **dict(zip(columns, row))}
        for row in rows + rows[:2]
    ]


def _trend_points() -> list[dict]:
    rows = [
        (1, "Ann", "US", date(2016, 3, 6), 40),
        (2, "Ann", "US", date(2016, 3, 6), 60),
        (3, "Ann", "us", date(2016, 3, 6), 99),
        (1, "Ann", "US", date(2015, 6, 1), 5),
        (4, "Ben", "US", date(2016, 4, 8), None),
        (5, "Zed", None, date(2016, 3, 6), 7),
        (6, "Éva", "US", date(2016, 3, 6), 7),
    ]
    return [
        {
            "fetched_at": DEFAULT_TIMESTAMP,
            **dict(zip(("fetch_id", "keyword", "geo", "point_date", "interest"), row)),
        }
        for row in rows
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    pages = [
        (1, 10, aired("{{Start date|2016|3|1}}", "1 April 2016<ref>x</ref>")),
        (2, 11, aired("[[May 1]],&nbsp;2015", "2015-06-23")),
        (3, 41, aired("{{start date|2015|2|30}}", "2015-06-23")),
        (5, 0, None),
    ]
    states = [
        ("New Hampshire", "33", 1400),
        ("District of Columbia", "11", 700),
        ("Ohio", "39", 11800),
    ]
    files = [
        ("scores_1.csv", "season,celebrity_name,week1_judge1_score\n7,Ann,8\n"),
        ("broken.tsv", 'a\t"b\n'),
    ]
    return {
        "score_sheets": _sheets(),
        "share_estimates": _estimates(),
        "trial_log": _trials(),
        "prediction_log": _predictions(),
        "submitted_panels": _submitted(),
        "api_responses": _responses(),
        "page_views": _page_views(),
        "trend_points": _trend_points(),
        "season_pages": [
            dict(zip(("season", "season_no", "payload"), row)) for row in pages
        ],
        "state_population": [
            dict(zip(("state_name", "state_code", "population"), row)) for row in states
        ],
        "raw_files": [
            {"file_id": n, "file_name": name, "file_text": text}
            for n, (name, text) in enumerate(files)
        ],
    }
