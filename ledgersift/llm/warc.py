"""Resolve "not modified" WARC revisit records to the responses they refer to.

A crawler that gets a 304 stores a revisit record without a payload. The payload is taken from the
latest earlier full response for the URL, provided that their validators match. The response headers
are then updated following the cache rules in RFC 9111, section 3.2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    inline,
    instr,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_subtract,
    unhex,
    upper,
    when,
    xxhash64,
)

from ledgersift.llm.corpus import materialize_and_free_shuffle
from ledgersift.operators.ordering import SortedGroups
from ledgersift.operators.skew import lookup

# Headers that a 304 must not update: those that describe the stored payload, and hop-by-hop
# headers, which apply only to a single connection.
_PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"
_URL = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*://)([^/?#@]*@|)([^/?#>\s]*)([^?#>]*)\??([^#>]*)"
# Percent-encoded letters, digits and ``-._~``, which are safe to decode (RFC 3986, section 2.3).
_UNRESERVED_ESCAPE = r"^%(2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)"
_BLANK_LINE = "\r\n\r\n"


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse each uncompressed WARC ``record`` into the columns that `resolve_revisits` expects.

    ``headers`` lists the HTTP fields in their original order, with lowercase names. Missing or
    malformed values are null. ``is_truncated`` is true if the record is marked as truncated or is
    shorter than its declared length.
    """
    record = col("record").cast("binary")
    header_text = substring_index(record.cast("string"), _BLANK_LINE, 2)
    parts = raw.select(
        split(make_valid_utf8(header_text), _BLANK_LINE).alias("heads"),
        substr(record, octet_length(header_text) + len(_BLANK_LINE) + 1).alias("rest"),
        octet_length(substring_index(header_text, _BLANK_LINE, -1)).alias("http_bytes"),
    )
    http_header = get("heads", 1)
    parts = parts.withColumn("warc", _parse_header_fields(get("heads", 0)))
    block_bytes = header("content-length", "warc").try_cast("int")
    parts = parts.withColumn(
        "payload_bytes", try_subtract(block_bytes, col("http_bytes") + 4)
    )
    is_incomplete = coalesce(octet_length("rest") < col("payload_bytes"), lit(False))
    parsed = struct(
        header("warc-record-id", "warc").alias("record_id"),
        header("warc-type", "warc").alias("record_type"),
        header("warc-target-uri", "warc").alias("target_uri"),
        header("warc-date", "warc").try_cast("timestamp").alias("captured_at"),
        header("warc-profile", "warc").alias("profile"),
        (header("warc-truncated", "warc").isNotNull() | is_incomplete).alias(
            "is_truncated"
        ),
        regexp_extract(http_header, r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_header_fields(http_header).alias("headers"),
        substr("rest", lit(1), "payload_bytes").alias("payload"),
    )
    # The generator blocks predicate pushdown, which would re-parse the record for each filter term.
    return parts.select(inline(array(parsed)))


def _parse_header_fields(header_text: Column) -> Column:
    lines = split(regexp_replace(header_text, r"\r\n[ \t]+", " "), "\r\n")

    def parse_field(line: Column) -> Column:
        name = lower(trim(substring_index(line, ":", 1)))
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    return transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_field
    )


def header(name: str, headers: Column | str = "headers") -> Column:
    """Return the first value of the header with the given lowercase name, or null if absent."""
    return get(F.filter(headers, lambda field: lower(field["name"]) == name), 0)[
        "value"
    ]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the input is not a URL with a host.

    Lowercases the scheme and host, replaces an empty path with ``/``, and sorts the query
    parameters. Removes the default port, tracking parameters and the fragment. Normalizes
    percent-encoding and resolves ``.`` and ``..`` segments.
    """
    scheme, user, host, path, query = (
        regexp_extract(trim(url), _URL, n) for n in range(1, 6)
    )
    path, query = (
        when(url.contains("%"), _normalize_percent_encoding(part)).otherwise(part)
        for part in (path, query)
    )
    path = when(url.rlike(r"(?i)/(\.|%2e)"), _remove_dot_segments(path)).otherwise(path)
    origin = concat(lower(scheme), user, lower(host))
    origin = regexp_replace(origin, r"^(http:.*):80$|^(https:.*):443$", "$1$2")
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(origin, regexp_replace(path, "^$", "/"))
    return when(host != "", concat_ws("?", base_url, query))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = upper(regexp_extract(part, r"^%\p{XDigit}{2}", 0))
        character = unhex(substring(escape, 2, 2)).cast("string")
        normalized = when(escape.rlike(_UNRESERVED_ESCAPE), character).otherwise(escape)
        return concat(normalized, substr(part, length(escape) + 1))

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_case = when(segment == "/..", regexp_replace(acc, "/[^/]*$", ""))
        return parent_case.when(segment == "/.", acc).otherwise(concat(acc, segment))

    terminated_path = regexp_replace(path, r"/\.\.?$", "$0/")
    return aggregate(split(terminated_path, "(?=/)"), lit(""), apply_segment)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, given records in the `parse_records` schema.

    Each row has the revisit's ``record_id``, canonical ``url`` and ``captured_at``; the
    ``response_id`` and ``response_at`` of the latest full response strictly before it; and an
    ``outcome``:

    - ``resolved``: the ETags match under weak comparison or, if either is missing, the
      Last-Modified dates match. Only these rows have the merged ``headers`` and the ``payload``.
    - ``validator_mismatch``: the validators differ.
    - ``no_validator``: the two records have no validator type in common.
    - ``no_response``: no such response exists, or the revisit has no usable URL or timestamp.

    A full response has status 200 and an untruncated payload of any length, including zero.
    Timestamp ties go to the greater ``record_id``. Records are deduplicated, extra columns are
    ignored, and empty input produces empty output.
    """
    record_type = lower("record_type")
    is_complete = col("payload").isNotNull() & ~coalesce("is_truncated", lit(False))
    is_response = (record_type == "response") & (col("status") == 200) & is_complete
    is_revisit = (record_type == "revisit") & col("profile").contains(
        "/revisit/server-not-modified"
    )
    content_hash = xxhash64(
        record_type, "target_uri", "captured_at", "headers", "payload"
    )
    record_key = struct("record_id", content_hash.alias("content")).alias("identity")
    captures = records.where(is_response | is_revisit).select(
        record_key,
        canonicalize_url(col("target_uri")).alias("url"),
        "captured_at",
        (record_type == "response").alias("is_response"),
        coalesce("headers", array()).alias("headers"),
    )
    matched = _with_latest_response(
        materialize_and_free_shuffle(captures.distinct())
    ).withColumn("outcome", _resolution_outcome())
    is_resolved = col("outcome") == "resolved"
    revisits = materialize_and_free_shuffle(
        matched.select(
            "identity.record_id",
            "url",
            "captured_at",
            "outcome",
            col("response.identity.record_id").alias("response_id"),
            col("response.captured_at").alias("response_at"),
            when(is_resolved, _merged_headers()).alias("headers"),
            when(is_resolved, col("response.identity")).alias("identity"),
        )
    )
    payloads = (
        records.where(is_response)
        .select(record_key, "payload")
        .dropDuplicates(["identity"])
    )
    return lookup(revisits, payloads, "identity", "left").drop("identity")


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier response for its URL.

    A revisit preceded by n responses matches response n. The running count is computed in slices,
    so it scales to any number of captures per URL.
    """
    is_response = col("is_response")
    has_url_and_time = col("url").isNotNull() & col("captured_at").isNotNull()
    sort_cols = ["captured_at", "is_response", "identity"]
    timeline = SortedGroups.in_slices(
        captures.where(has_url_and_time | ~is_response), ["url"], sort_cols
    )
    numbered = materialize_and_free_shuffle(
        timeline.with_running_total("response_no", is_response.cast("int")).rows
    )
    response = struct("identity", "captured_at", "headers").alias("response")
    responses = numbered.where(is_response).select("url", "response_no", response)
    return lookup(
        numbered.where(~is_response), responses, ["url", "response_no"], "left"
    )


def _resolution_outcome() -> Column:
    def validator_matches(name: str) -> Column:
        revisit_value, response_value = (
            header(name, headers) for headers in ("headers", "response.headers")
        )
        return regexp_replace(revisit_value, "^W/", "") == regexp_replace(
            response_value, "^W/", ""
        )

    is_match = coalesce(validator_matches("etag"), validator_matches("last-modified"))
    return (
        when(col("response").isNull(), "no_response")
        .when(is_match.isNull(), "no_validator")
        .when(is_match, "resolved")
        .otherwise("validator_mismatch")
    )


def _merged_headers() -> Column:
    """Return the response headers the revisit does not override, followed by its updates."""
    connection = F.filter("headers", lambda field: lower(field["name"]) == "connection")
    connection_options = split(lower(array_join(connection["value"], ",")), r"\s*,\s*")

    def is_updatable(field: Column) -> Column:
        name = lower(field["name"])
        is_protected = name.isin(*_PAYLOAD_HEADERS, *_HOP_BY_HOP_HEADERS)
        return ~is_protected & ~array_contains(connection_options, name)

    def is_overridden(field: Column) -> Column:
        in_revisit = exists(
            "headers", lambda other: lower(other["name"]) == lower(field["name"])
        )
        return coalesce(in_revisit & is_updatable(field), lit(False))

    retained_headers = F.filter("response.headers", lambda field: ~is_overridden(field))
    return concat(retained_headers, F.filter("headers", is_updatable))
