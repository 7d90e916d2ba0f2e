"""Resolving "not modified" records of web archives.

A crawler that gets status 304 stores a revisit record without a body.  Each one is
matched to the latest earlier full response for the same canonical URL; if their
validators agree, the revisit stands for that response, with its headers updated by
those that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stored headers that a 304 must not change: they describe the body or the connection.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)

_HOUR = 3_600_000_000  # microseconds


def canonical_url(url: str | Column) -> Column:
    """URL without scheme, user, ``www`` prefix, default port, fragment and final
    slash; host in lower case, query parameters sorted.  NULL stays NULL."""
    u = F.regexp_replace(F.trim(F.col(url) if isinstance(url, str) else url), r"#.*$", "")
    u = F.regexp_replace(u, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(u, r"^[^/?]*", 0)), r"^www\d*\.|:(?:80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(u, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(u, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """First value of a header, whatever the case of its name; NULL if absent."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored headers, with those that the 304 may change replaced by its own.

    Repeated headers stay repeated: a name is replaced with all its values."""
    allowed = F.filter(fresh, lambda h: ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))),
                    allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit with the response that it stands for.

    ``records`` has ``record_id, url, fetched_at timestamp, kind`` (``response`` or
    ``revisit``), ``status`` and ``headers`` (array of name and value).  Returns
    ``record_id, url, canonical, fetched_at, outcome, response_id, headers``, where
    ``outcome`` is ``resolved``; ``changed`` if the ETags differ (weakly compared) or,
    without two ETags, the modification times; ``unverified`` if the two sides have no
    kind of validator in common; or ``missing`` if there is no earlier response.  Only resolved
    revisits get merged headers; others keep their own.  The body is not copied: it
    stays with ``response_id``.

    A full response has status 200.  Of responses stored at the same moment the
    largest id counts.  Records without URL or time never match.  Repeated revisits are
    resolved one by one, other columns are ignored, and an empty table gives no rows.  Histories are
    searched hour by hour, and each hour starts from the last response before it,
    so the records of one busy URL are spread over tasks.
    """
    micros = F.unix_micros("fetched_at")
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    history = records.where(full | (F.col("kind") == "revisit")).select(
        "record_id", "url", "fetched_at", "kind", "headers", canonical_url("url").alias("canonical"),
        micros.alias("at"), F.floor(micros / _HOUR).alias("hour"))
    response = F.when(F.col("kind") == "response", F.struct("at", "record_id", "headers"))
    earlier = Window.partitionBy("canonical", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    hours = Window.partitionBy("canonical").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = history.groupBy("canonical", "hour").agg(F.max(response).alias("last")) \
        .select("canonical", "hour", F.max("last").over(hours).alias("carried"))
    matched = history.withColumn("found", F.max(response).over(earlier)).where("kind = 'revisit'") \
        .join(carried, ["canonical", "hour"], "left") \
        .withColumn("found", F.when(F.col("canonical").isNotNull() & F.col("at").isNotNull(),
                                    F.coalesce("found", "carried")))
    own, stored = F.col("headers"), F.col("found.headers")
    tags = [F.regexp_replace(header(h, "etag"), "^W/", "") for h in (own, stored)]
    times = [header(h, "last-modified") for h in (own, stored)]
    outcome = (F.when(F.col("found").isNull(), "missing")
               .when(tags[0] == tags[1], "resolved").when(tags[0] != tags[1], "changed")
               .when(times[0] == times[1], "resolved").when(times[0] != times[1], "changed")
               .otherwise("unverified"))
    return matched.withColumn("outcome", outcome).select(
        "record_id", "url", "canonical", "fetched_at", "outcome", F.col("found.record_id").alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged_headers(stored, own)).otherwise(own).alias("headers"))
