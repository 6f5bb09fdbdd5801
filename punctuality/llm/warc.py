"""Web captures that a server answered with "not modified", resolved to the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that a "not modified" answer may update (RFC 9110, section 15.4.5).
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without user, default port and fragment; query parameters in order; "/" for no path."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.regexp_replace(F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)), "//[^@]*@", "//")
    head = F.regexp_replace(F.regexp_replace(head, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    path, query = F.regexp_extract(rest, r"^([^?]*)", 1), F.regexp_extract(rest, r"\?(.*)$", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda x: x != "")), "&")
    return F.concat(head, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def resolve_revisits(captures: DataFrame, period: str = "day") -> DataFrame:
    """Per revisit the latest earlier full response of its canonical URL.

    `captures` has `record_id` (long), `url`, `captured_at`, `kind` ("response" or
    "revisit") and `headers` (a map with keys in lower case). Returns, for each
    revisit, `record_id`, `url` (canonical), `captured_at`, `refers_to`, `status`
    and `headers`. The status is

    - "resolved": the validators that both have (etag, else last-modified) agree;
      the headers are the response's, with those that a "not modified" answer may
      update taken from the revisit;
    - "unverified": they share no validator; headers as above;
    - "changed": the validators differ, so the response is not what the revisit
      saw; no headers;
    - "missing": no earlier response; no headers.

    A response at the very time of a revisit counts as earlier; of several at one
    time the largest `record_id` counts. A null url or time leaves a revisit missing.

    The as-of join runs in two steps, so that the captures of a popular URL do not
    meet in one task: inside each `period`, then over one row per URL and period.
    """
    known = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "kind", "headers", F.date_trunc(period, "captured_at").alias("period")
    )
    dated = known.where("url is not null and captured_at is not null")
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id", F.col("headers").alias("values")))
    inside = Window.partitionBy("url", "period").orderBy("captured_at", F.col("kind") == "revisit", "record_id")
    rows = dated.withColumn("near", F.last(response, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))

    # The last response of each period, carried to the periods after it.
    last = dated.where("kind = 'response'").groupBy("url", "period").agg(F.max(F.struct("captured_at", "record_id")).alias("last"))
    periods = dated.select("url", "period").distinct().join(last, ["url", "period"], "left")
    before = Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.withColumn("carried", F.last("last", ignorenulls=True).over(before)).where("carried is not null")
    carried = carried.select("url", "period", F.col("carried.record_id").alias("far_id"))
    revisits = rows.where("kind = 'revisit'").join(carried, ["url", "period"], "left")
    far = dated.where("kind = 'response'").select(F.col("record_id").alias("far_id"), F.col("headers").alias("far_headers"))
    wanted = F.when(F.col("near").isNull(), F.col("far_id"))
    found = revisits.withColumn("far_id", wanted).join(far.dropDuplicates(["far_id"]), "far_id", "left")
    found = found.withColumn("refers_to", F.coalesce("near.record_id", "far_id")).withColumn("old", F.coalesce("near.values", "far_headers"))
    undated = known.where("kind = 'revisit' and (url is null or captured_at is null)")
    nothing = [F.lit(None).cast("long").alias("refers_to"), F.lit(None).cast(captures.schema["headers"].dataType).alias("old")]
    found = found.select("record_id", "url", "captured_at", "headers", "refers_to", "old").unionByName(
        undated.select("record_id", "url", "captured_at", "headers", *nothing)
    )
    same = F.coalesce(*[F.col("old")[x] == F.col("headers")[x] for x in ("etag", "last-modified")])
    status = F.when(F.col("refers_to").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    update = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: name.isin(UPDATED))
    kept = F.map_filter(F.coalesce("old", F.create_map().cast("map<string,string>")), lambda name, _: ~F.map_contains_key(update, name))
    headers = F.when(status.isin("resolved", "unverified"), F.map_concat(kept, update))
    return found.select("record_id", "url", "captured_at", "refers_to", status.alias("status"), headers.alias("headers"))
