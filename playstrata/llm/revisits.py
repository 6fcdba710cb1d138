"""Reconstruct full responses from the not-modified revisit records of a web archive.

A crawler that receives "304 Not Modified" stores only the new headers. The payload comes from the latest
prior full response for the URL, provided that their validators match (RFC 9111, section 4.3.4), and
that response's headers are updated with the new ones (section 3.2).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.llm.corpus import stepwise
from playstrata.llm.warc import canonical_url, header_field
from playstrata.operators.joins import lookup
from playstrata.operators.ranking import BLOCK_COLUMN, partition_by_range
from playstrata.scratch import materialize
from playstrata.session import temporary_settings

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_FIELDS = """connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization
    proxy-connection te trailer transfer-encoding upgrade
    content-digest content-encoding content-length content-md5 content-range content-type""".split()

_IDENTITY_COLUMNS = (
    "record_id",
    "target_uri",
    "warc_date",
    "payload_digest",
    "headers",
)
# Blocks only need to be roughly balanced, so Spark can pick range boundaries from a small sample of hashed keys.
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "10"
}


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``parse_records``.

    A full response has status 200 and is not truncated. It must be strictly earlier than the revisit, and
    timestamp ties are broken by the greatest ``record_id``. Returns the revisit's ``record_id``,
    ``target_uri`` and ``warc_date``, the ``original_id`` and ``original_date``, and an ``outcome``:

    * ``resolved``: a validator matches and none differs. The merged ``headers`` and the ``payload`` are populated.
    * ``unverified``: the records have no validator in common. Both columns are still populated.
    * ``validator_mismatch``, ``no_earlier_response``, or ``unusable`` (missing URL or date): both columns are null.

    Duplicate revisits are preserved, and duplicate responses have no effect. Other records and columns
    are ignored, and empty input gives empty output. Payloads are shuffled only once, for the final join.
    """
    is_full_response = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.col("truncated").isNull()
    )
    is_not_modified = F.col("profile").endswith("/server-not-modified") | (
        F.col("status") == 304
    )
    record_hash = F.unhex(F.md5(F.to_json(F.struct(*_IDENTITY_COLUMNS))))
    candidates = records.filter(
        is_full_response | (F.col("warc_type") == "revisit") & is_not_modified
    )
    keyed = candidates.select(
        *_IDENTITY_COLUMNS,
        "refers_to",
        "payload",
        F.when(is_full_response, record_hash).alias("source")
    )

    matched = _match_revisits(keyed.drop("payload"))
    payloads = (
        keyed.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.max("payload").alias("payload"))
    )
    with_payloads = lookup(
        matched.filter(F.col("source").isNotNull()), payloads, "source"
    )
    return with_payloads.unionByName(
        matched.filter(F.col("source").isNull()), allowMissingColumns=True
    ).drop("source")


@stepwise
def _match_revisits(records: DataFrame) -> DataFrame:
    """Match revisits to their original responses, without payloads.

    In the input, only full responses have a ``source`` key. In the output, it is the join key for a revisit's payload.
    """
    records = materialize(records.withColumn("url", canonical_url("target_uri")))
    has_join_keys = F.col("url").isNotNull() & F.col("warc_date").isNotNull()
    revisits = records.filter(F.col("source").isNull())
    joined = lookup(
        revisits.filter(has_join_keys),
        _find_latest_prior_response(records.filter(has_join_keys)),
        ["url", "warc_date"],
    )
    joined = joined.unionByName(
        revisits.filter(~has_join_keys), allowMissingColumns=True
    )

    validators_match = _validators_agree()
    outcome = (
        F.when(~has_join_keys, "unusable")
        .when(F.col("original").isNull(), "no_earlier_response")
        .when(F.col("agreement").isNull(), "unverified")
        .when(F.col("agreement"), "resolved")
        .otherwise("validator_mismatch")
    )
    can_reconstruct = F.col("outcome").isin("resolved", "unverified")
    return (
        joined.withColumn("agreement", validators_match)
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "target_uri",
            "warc_date",
            F.col("original.record_id").alias("original_id"),
            F.col("original.warc_date").alias("original_date"),
            "outcome",
            F.when(
                can_reconstruct,
                _merge_headers(F.col("original.headers"), F.col("headers")),
            ).alias("headers"),
            F.when(can_reconstruct, F.col("original.source")).alias("source"),
        )
    )


def _find_latest_prior_response(records: DataFrame) -> DataFrame:
    """Return the latest prior full response for each ``url`` and ``warc_date`` as ``original`` (an as-of join).

    One URL can account for much of a crawl, so it is never sorted in a single task. Its records are aggregated
    per timestamp and range-partitioned into blocks of similar size, however close in time they are. A window
    searches each block, falling back to a second window with one row per block for responses in earlier blocks.
    """
    metadata = F.struct("warc_date", "record_id", "source", "payload_digest", "headers")
    response = F.when(F.col("source").isNotNull(), metadata)
    per_timestamp = records.groupBy("url", "warc_date").agg(
        F.max(response).alias("response")
    )
    with temporary_settings(records.sparkSession, _RANGE_SAMPLING_CONF):
        per_timestamp = partition_by_range(
            per_timestamp, [F.xxhash64("url"), "warc_date"]
        )

    def get_prior_response(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("response").over(window)

    per_block = per_timestamp.groupBy("url", BLOCK_COLUMN).agg(
        F.max("response").alias("response")
    )
    fallbacks = per_block.select(
        "url", BLOCK_COLUMN, get_prior_response(["url"], BLOCK_COLUMN).alias("carried")
    ).dropna(subset="carried")
    original = F.coalesce(
        get_prior_response(["url", BLOCK_COLUMN], "warc_date"), "carried"
    )
    # The window needs this join's shuffle anyway, so a broadcast would save nothing.
    joined = per_timestamp.join(fallbacks.hint("merge"), ["url", BLOCK_COLUMN], "left")
    return joined.select("url", "warc_date", original.alias("original"))


def _validators_agree() -> Column:
    """Return false if any validator present in both records differs, null if they share none, and true otherwise."""
    new_etag = header_field("headers", "ETag")
    old_etag = header_field("original.headers", "ETag")
    # A new weak ETag can match a stored strong one, but not vice versa. Last-Modified applies only if an ETag is missing.
    same_etag = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    same_date = header_field("headers", "Last-Modified") == header_field(
        "original.headers", "Last-Modified"
    )
    same_digest = F.lower("payload_digest") == F.lower("original.payload_digest")
    return F.least(
        F.coalesce(same_etag, same_date),
        same_digest,
        F.col("refers_to") == F.col("original.record_id"),
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the unprotected new headers into the stored ones, replacing all stored lines with the same name."""

    def split_lines(headers: Column) -> Column:
        return F.array_remove(F.split(F.concat_ws("", headers), "\r\n"), "")

    def parse_name(line: Column) -> Column:
        return F.lower(F.trim(F.substring_index(line, ":", 1)))

    connection_options = F.array_join(
        F.regexp_extract_all(
            F.lower(F.concat_ws("", new_headers)), F.lit("(?m)^connection:(.*)")
        ),
        ",",
    )
    protected_names = F.split(
        F.concat_ws(",", connection_options, F.lit(",".join(PROTECTED_FIELDS))),
        r"[\s,]+",
    )
    updates = F.filter(
        split_lines(new_headers),
        lambda line: ~F.array_contains(protected_names, parse_name(line)),
    )
    unchanged = F.aggregate(
        updates,
        split_lines(stored_headers),
        lambda acc, new: F.filter(acc, lambda old: parse_name(old) != parse_name(new)),
    )
    return F.array_join(F.concat(unchanged, updates), "\r\n")
