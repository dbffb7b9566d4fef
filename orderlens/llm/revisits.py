"""Resolving "not modified" revisits in web archives to the response they stand for.

A crawler that is told "304 Not Modified" stores a revisit record without a page. This is
an as-of join: for each revisit, the latest full response of the same canonical URL before
it. The response counts only if the validators agree, and the revisit's headers then
replace those that a 304 answer may update.

Records are sorted into ranges by URL and time, so a URL with any share of all records is
spread over several tasks; the last response before each range is handed on in a table
with a few rows per range. Payloads never move: ``response_id`` names the record that has it.

Defined results: a revisit without an earlier response, or with a null URL or time, is
``unresolved``; a response at the very same time is not earlier; of responses at one time
the one with the greatest id counts; repeated records are resolved alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Headers that describe the stored body or one connection: a 304 answer must not replace them.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """A URL without scheme, user, ``www.``, default port, fragment and slash at the end of its path, its host in lower case."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*:", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^//(?:[^/?#@]*@)?([^/?#]*)", 1)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^//[^/?#]*([^#]*)", 1), r"^([^?]*?)/+(\?|$)", "$1$2")
    return F.concat(host, path)


def _header(headers: Column, name: str) -> Column:
    return F.get(F.map_values(F.map_filter(headers, lambda k, _: F.lower(k) == name)), F.lit(0))


def _validator(headers: Column) -> Column:
    """The entity tag without its weakness mark, and the time of the last change."""
    return F.struct(F.regexp_replace(_header(headers, "etag"), r"^\s*W/", "").alias("etag"),
                    F.trim(_header(headers, "last-modified")).alias("modified"))


def merge_headers(stored: Column, fresh: Column) -> Column:
    """The stored headers, updated by those of a 304 answer that may replace them; names are lower-cased."""
    def lowered(headers: Column) -> Column:
        return F.transform(headers, lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))

    new = F.filter(lowered(F.map_entries(F.coalesce(fresh, F.create_map().cast("map<string,string>")))),
                   lambda h: ~h["key"].isin(KEPT_HEADERS))
    names = F.transform(new, lambda h: h["key"])
    old = F.filter(lowered(stored), lambda h: ~F.array_contains(names, h["key"]))
    return F.array_sort(F.array_distinct(F.concat(old, new)))


def resolve_revisits(records: DataFrame, id_col: str = "record_id", url_col: str = "url", time_col: str = "captured",
                     type_col: str = "record_type", headers_col: str = "headers") -> DataFrame:
    """One row per revisit: its id, ``outcome``, ``response_id`` and the merged ``headers`` (sorted name and value pairs).

    ``outcome`` is ``resolved``, ``changed`` when a validator disagrees, or ``unresolved``.
    An entity tag on both sides decides alone, else the times of the last change do;
    without a validator on both sides, the latest response is taken.
    """
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    rows = records.select(F.col(id_col).alias("id"), canonical_url(F.col(url_col)).alias("url"), micros.alias("at"),
                          F.lower(type_col).alias("type"), F.col(headers_col).alias("headers")) \
        .where(F.col("type").isin("response", "revisit"))
    entries = F.array_sort(F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>"))))
    response = F.when(F.col("type") == "response", F.struct("at", "id", _validator(F.col("headers")).alias("validator"), entries.alias("headers")))
    parts = max(1, int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = cut_lineage(rows.withColumn("response", response).repartitionByRange(parts, "url", "at")
                         .withColumn("range", F.spark_partition_id()))

    # Equal (url, at) pairs share a range, so all that earlier ranges have of a URL is earlier.
    earlier = Window.partitionBy("range", "url").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    by_range = Window.partitionBy("url").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = placed.groupBy("range", "url").agg(F.max("response").alias("latest")) \
        .withColumn("ranges", F.count(F.lit(1)).over(Window.partitionBy("url"))).where("ranges > 1") \
        .select("range", "url", F.max("latest").over(by_range).alias("handed"))
    found = placed.withColumn("own", F.max("response").over(earlier)).where("type = 'revisit'") \
        .join(handed, ["range", "url"], "left").withColumn("found", F.coalesce("own", "handed"))

    mine, theirs = _validator(F.col("headers")), F.col("found.validator")
    agrees = F.coalesce(mine["etag"] == theirs["etag"], mine["modified"] == theirs["modified"], F.lit(True))
    located = F.col("found").isNotNull() & F.col("at").isNotNull() & F.col("url").isNotNull() & (F.col("url") != "")
    outcome = F.when(~located, "unresolved").when(agrees, "resolved").otherwise("changed")
    return found.withColumn("outcome", outcome).select(
        F.col("id").alias(id_col), "outcome", F.when(F.col("outcome") == "resolved", F.col("found.id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merge_headers(F.col("found.headers"), F.col("headers"))).alias("headers"))
