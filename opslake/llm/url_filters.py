"""Filter web captures by dated URL lists, as the lists stood when a page was fetched.

List entries say when a rule was added to a list or taken off it. They become intervals during
which the rule held, and each capture is joined as of its fetch time with the rules for its host,
the host's parent domains and the leading folders of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rule(rule: Column) -> Column:
    """A rule as ``url_rules`` writes it: the host in lower case, no slash at the end."""
    host = F.substring_index(rule, "/", 1)
    return F.concat(F.lower(host), F.rtrim(F.substring(rule, F.length(host) + 1, F.length(rule)), F.lit("/")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, rule, valid_from, valid_to): when each rule held; an open end is NULL.

    ``entries`` has (list_name, rule, action, dated); ``action`` is ``add`` or ``remove``. Of
    entries with equal dates a removal counts last. Entries with a NULL rule or date and empty
    intervals are left out; repeated entries change nothing. A rule is a host or a host with
    folders; the host's case and slashes at the end don't matter, the folders' case does.
    """
    known = entries.where("rule is not null and dated is not null and action in ('add', 'remove')")
    steps = known.groupBy("list_name", _rule(F.col("rule")).alias("rule"), "dated").agg(F.min(F.col("action") == "add").alias("added"))
    following = F.lead("dated").over(Window.partitionBy("list_name", "rule").orderBy("dated"))
    return steps.withColumn("valid_to", following).where("added").select("list_name", "rule", F.col("dated").alias("valid_from"), "valid_to")


def url_rules(url: Column) -> Column:
    """The rules that apply to a URL: its host and parent domains, and the host with each leading folder."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), r"\.+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    folders = F.filter(F.split(F.regexp_extract(url, r"^[^:]+://[^/?#]+/([^?#]*)/", 1), "/"), lambda x: x != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(folders)), lambda i: F.concat_ws("/", host, F.slice(folders, 1, i)))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """All rows and columns of ``captures`` (url, fetched_at) with ``lists`` and ``blocked``.

    ``lists`` are the sorted names of the lists that held a rule for the URL at ``fetched_at``,
    from the moment of its addition up to but not at its removal. Captures without a readable
    host or a fetch time match nothing. Columns of these two names are replaced. Repeated rows
    stay.
    """
    captures = captures.drop("lists", "blocked")
    rules = validity_intervals(entries)
    asked = captures.where("fetched_at is not null").select(F.col("url").alias("__url"), F.col("fetched_at").alias("__at")).distinct()
    hits = asked.select("__url", "__at", F.explode(url_rules(F.col("__url"))).alias("rule")).join(rules, "rule").where(
        "valid_from <= __at and (valid_to is null or __at < valid_to)"
    )
    lists = hits.groupBy("__url", "__at").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    joined = captures.join(lists, (F.col("url") == F.col("__url")) & (F.col("fetched_at") == F.col("__at")), "left")
    found = F.coalesce("lists", F.array().cast("array<string>"))
    return joined.withColumns({"lists": found, "blocked": F.size(found) > 0}).drop("__url", "__at")
