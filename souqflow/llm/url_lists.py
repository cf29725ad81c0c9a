"""Judging web captures by the filter lists that held when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..operators.joins import as_of_join, salted_lookup_join

HOST = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#\s]+)"


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals: ``domain, action, valid_from, valid_to``.

    ``entries`` has ``domain``, ``action`` (``block``, ``allow`` or ``remove``) and
    ``listed_at``. An entry holds until the domain's next one, the last without end
    (``valid_to`` null). Of entries with one domain and time the action that comes first
    in the alphabet counts. Entries without a domain, action or time, or with another
    action, are left out.
    """
    known = entries.select(F.lower(F.trim("domain")).alias("domain"), F.lower("action").alias("action"), "listed_at").where(
        F.col("domain").isNotNull() & F.col("listed_at").isNotNull() & F.col("action").isin("block", "allow", "remove"))
    single = known.groupBy("domain", "listed_at").agg(F.min("action").alias("action"))
    later = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return single.select("domain", "action", F.col("listed_at").alias("valid_from"), later.alias("valid_to")).where(
        "action <> 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate every capture against the entries active at its fetch time.

    ``captures`` has ``page_id, url, fetched_at``. An entry covers its domain and all hosts
    below it; the most specific active entry decides. Returns ``page_id, host, domain,
    action, kept``, with null ``domain`` and ``action`` where no entry is active; only
    ``block`` removes a page.

    Captures without a readable host or a time match nothing and are kept. Repeated rows
    each get the same verdict. An empty table gives no rows; an empty list keeps all.
    Hosts are judged once per fetch time, before the captures are joined to the verdicts. Suffixes that are on no
    list, such as bare top-level domains, are dropped first. Captures and intervals of a domain are then merged in time order, hour
    by hour, so no pairs are formed and a busy domain is spread over as many tasks as it has hours.
    """
    pages = captures.select("page_id", host_of(F.col("url")).alias("host"), "fetched_at")
    asked = pages.select("host", "fetched_at").where("host is not null and fetched_at is not null").distinct()
    intervals = entry_intervals(entries)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = salted_lookup_join(asked.select("host").distinct().withColumn("suffix", F.explode(suffixes)),
                                intervals.select("domain").distinct(), "suffix", "domain", "host", "inner")
    dated = asked.join(listed.select("host", "domain"), "host")
    latest = as_of_join(dated, intervals, "domain", "fetched_at", "domain", "valid_from", "entry")
    active = F.col("entry.valid_to").isNull() | (F.col("fetched_at") < F.col("entry.valid_to"))
    verdicts = latest.where(F.col("entry").isNotNull() & active).groupBy("host", "fetched_at").agg(
        F.max_by("entry", F.length("domain")).alias("entry"))
    return pages.join(verdicts, ["host", "fetched_at"], "left").select(
        "page_id", "host", "entry.domain", "entry.action",
        F.coalesce(F.col("entry.action") != "block", F.lit(True)).alias("kept"))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without a final dot; null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(host != "", host)
