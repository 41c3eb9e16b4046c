"""Dated URL lists applied to captures; hosts and dates are made up."""

import datetime as dt

from pyspark.sql import functions as F

from opslake.llm.url_filters import filter_captures


def day(n):
    return dt.datetime(2026, 1, n)


def test_lists_hold_from_addition_to_removal(spark):
    entries = spark.createDataFrame([
        ("spam", "Bad.example", "add", day(5)), ("spam", "bad.example", "remove", day(10)), ("spam", "bad.example", "add", day(20)),
        ("spam", "bad.example", "add", day(5)), ("adult", "ok.example/x", "add", day(1)), ("adult", "tie.example", "add", day(3)),
        ("adult", "Dir.example/Private/", "add", day(1)), ("spam", "dir.example/Private", "add", day(1)), ("spam", "slash.example/", "add", day(1)),
        ("adult", "tie.example", "remove", day(3)), ("adult", None, "add", day(1)), ("adult", "bad.example", "add", None),
    ], "list_name string, rule string, action string, dated timestamp")
    cases = [
        ("http://bad.example/a", 4, []), ("http://www.BAD.example:80/a?b", 5, ["spam"]), ("https://u@bad.example.", 9, ["spam"]),
        ("http://bad.example/", 10, []), ("http://bad.example/", 25, ["spam"]), ("http://notbad.example/", 6, []),
        ("http://ok.example/x/y.html", 2, ["adult"]), ("http://ok.example/xy/", 2, []), ("http://tie.example/", 4, []),
        ("http://DIR.example/Private/x", 6, ["adult", "spam"]), ("http://dir.example/private/x", 6, []), ("http://slash.example/a", 6, ["spam"]),
        ("no url", 6, []), ("", 6, []), (None, 6, []), ("http://bad.example/", None, []), ("http://bad.example/", 6, ["spam"]),
        ("http://bad.example/", 6, ["spam"]),
    ]
    captures = spark.createDataFrame([(i, u, d and day(d), True) for i, (u, d, _) in enumerate(cases)], "i int, url string, fetched_at timestamp, blocked boolean").withColumns({"at": F.lit(1), "of_url": F.lit("x"), "a.b": F.lit(2)})
    found = {r.i: (r.lists, r.blocked) for r in filter_captures(captures, entries).collect()}
    assert found == {i: (lists, bool(lists)) for i, (_, _, lists) in enumerate(cases)}
    assert filter_captures(captures, entries.where("false")).where("blocked").count() == 0
    assert filter_captures(captures.where("false"), entries).collect() == []
