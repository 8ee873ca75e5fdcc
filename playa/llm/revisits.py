"""Resolve WARC "not modified" revisit records to their original responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.llm.identity import deduplicate_by_id
from playa.llm.urls import canonical_url
from playa.llm.warc import header
from playa.operators.ordered import with_forward_fill
from playa.scratch import materialize

# Headers that a 304 response may update (RFC 9110, 15.4.5). Excludes headers that describe the stored payload.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
RESOLVED = "resolved"

_CAPTURE = ("record_id", "target_uri", "warc_date", "payload_digest", "http_headers")


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the output of :func:`playa.llm.warc.parse_records`.

    A revisit's original is the latest complete HTTP 200 response with the same canonical URL and a strictly earlier
    date, with ties broken by the highest record id. The ``outcome`` is ``resolved`` or a failure reason:
    ``no_earlier_response``, ``digest_mismatch``, ``etag_mismatch``, ``last_modified_mismatch`` or ``no_validator``.
    A resolved row has the original's ``payload`` and ``http_headers``, with any ``updatable_headers`` in the revisit
    taking precedence. Both columns are null in unresolved rows.

    Records without a valid URL or date are never matched. Duplicate responses count once, while duplicate revisits
    are all returned. Other records and columns are ignored, and empty input returns no rows.
    The as-of join excludes payloads and handles skew by splitting a hot URL's history across tasks.
    """
    key = F.unhex(
        F.md5(
            F.to_json(
                F.struct(
                    *_CAPTURE, F.col("warc_date").cast("string").alias("exact_date")
                )
            )
        )
    )
    is_complete = F.expr(
        "warc_type = 'response' AND http_status = 200 AND incomplete IS NULL AND warc_date IS NOT NULL"
    )
    is_revisit = F.expr(
        "warc_type = 'revisit' AND profile LIKE '%/server-not-modified%'"
    )
    timeline = materialize(
        records.filter(is_complete | is_revisit)
        .select(
            *_CAPTURE,
            canonical_url(F.col("target_uri")).alias("url"),
            is_complete.alias("is_full")
        )
        .select(
            "url",
            "warc_date",
            "is_full",
            "record_id",
            F.when(F.col("is_full") & F.isnotnull("url"), key).alias("key"),
            F.when(
                ~F.col("is_full"),
                F.struct("target_uri", "payload_digest", "http_headers"),
            ).alias("revisit"),
        )
    )
    filled = with_forward_fill(
        timeline, ["url"], ["warc_date", "is_full", "record_id", "key"], "key", "latest"
    )
    revisits = (
        filled.filter("NOT is_full").drop("key").withColumnRenamed("latest", "key")
    )
    responses = records.filter(is_complete).select(
        key.alias("key"), F.struct(*_CAPTURE, "payload").alias("original")
    )

    revisit = F.col("revisit")
    original = F.col("original")
    is_resolved = F.col("outcome") == RESOLVED
    return (
        revisits.join(deduplicate_by_id(responses, "key", ids=timeline), "key", "left")
        .withColumn("outcome", _revalidation_outcome(revisit, original))
        .select(
            "record_id",
            revisit.target_uri.alias("target_uri"),
            F.col("url").alias("canonical_url"),
            "warc_date",
            "outcome",
            original.record_id.alias("original_record_id"),
            original.warc_date.alias("original_date"),
            F.when(
                is_resolved,
                _merge_headers(
                    original.http_headers, revisit.http_headers, updatable_headers
                ),
            ).alias("http_headers"),
            F.when(is_resolved, original.payload).alias("payload"),
        )
    )


def _revalidation_outcome(revisit: Column, original: Column) -> Column:
    """Validate a revisit against its original (RFC 9111, 4.3.4) and return the outcome.

    A strong ETag must match exactly, while a weak one ignores the ``W/`` prefix. Without an ETag, Last-Modified must
    match. A revisit without validators only refreshes a response that also has none, unless the payload digests match.
    """
    new_etag, old_etag = (
        header(record.http_headers, "etag") for record in (revisit, original)
    )
    new_date, old_date = (
        header(record.http_headers, "last-modified") for record in (revisit, original)
    )
    new_digest = F.lower(revisit.payload_digest)
    old_digest = F.lower(original.payload_digest)
    same_algorithm = F.substring_index(new_digest, ":", 1) == F.substring_index(
        old_digest, ":", 1
    )

    def resolve_if(condition: Column, failure_reason: str) -> Column:
        return F.when(condition, RESOLVED).otherwise(failure_reason)

    return (
        F.when(original.isNull(), "no_earlier_response")
        .when(same_algorithm & (new_digest != old_digest), "digest_mismatch")
        .when(
            new_etag.isNotNull(),
            resolve_if(
                new_etag.isin(old_etag, F.concat(F.lit("W/"), old_etag)),
                "etag_mismatch",
            ),
        )
        .when(
            new_date.isNotNull(),
            resolve_if(new_date == old_date, "last_modified_mismatch"),
        )
        .otherwise(
            resolve_if(
                (new_digest == old_digest) | F.coalesce(old_etag, old_date).isNull(),
                "no_validator",
            )
        )
    )


def _merge_headers(
    old_headers: Column, new_headers: Column, updatable_headers: Sequence[str]
) -> Column:
    """Return the retained old headers followed by the updates. An update replaces all headers with the same name."""
    allowed_names = [name.lower() for name in updatable_headers]
    updates = F.filter(
        F.coalesce(new_headers, F.array()),
        lambda field: F.lower(field["name"]).isin(allowed_names),
    )
    updated_names = F.transform(updates, lambda field: F.lower(field["name"]))
    return F.concat(
        F.filter(
            old_headers,
            lambda field: ~F.array_contains(updated_names, F.lower(field["name"])),
        ),
        updates,
    )
