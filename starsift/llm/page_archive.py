"""Web pages as WARC records, with repeated payloads stored once.

A page whose payload has at least ``MIN_REPEAT`` bytes and equals that of a page
with a smaller id becomes a revisit record, which refers to the page with the
smallest id and holds no payload. All other pages are responses. A null page is
an empty payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.warc import register
from starsift.operators.skew import salted_join
from starsift.session import materialize

MIN_REPEAT = 100


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) to ``folder`` as one record each."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    hashed = pages.select("page_id", "url", payload.alias("payload"))
    digests = materialize(hashed.select("page_id", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("n")))
    repeated = digests.where(F.col("n") >= MIN_REPEAT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    # only repeats are looked up, so pages themselves are not shuffled where these are few
    revisits = salted_join(digests, repeated.where("copies > 1").select("digest", "first"), ["digest"], "page_id")
    revisits = materialize(revisits.where("page_id != first").select("page_id", "first").distinct())
    marked = hashed.join(revisits, "page_id", "left")
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    records = marked.select(
        urn("page_id").alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("uri"),
        F.concat(F.lit("sha256:"), F.sha2("payload", 256)).alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_length"),
        urn("first").alias("refers_to"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
    )
    register(pages.sparkSession)
    records.write.format("warc").mode("append").save(folder)


def archived_pages(spark, folder: str) -> DataFrame:
    """The records of ``archive_pages`` read back, one row per page.

    Length and digest of a response are taken from its payload as read, those of
    a revisit from its header.
    """
    register(spark)
    number = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")
    stored = F.col("record_type") == "response"
    return spark.read.format("warc").load(folder).select(
        number("record_id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(~stored, number("refers_to")).alias("refers_to"),
    )
