"""Incremental secret scanning over all file versions, backed by a table of previous scans.

Content is keyed by its SHA-256, and each rule is versioned by a hash of its definition. A scan
processes only the (blob, rule version) pairs missing from the table, so new commits scan only new
content and editing a rule reruns only that rule. The table stores offsets, never the secrets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    collect_list,
    element_at,
    flatten,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgersift.functions.columns import named
from ledgersift.llm import corpus
from ledgersift.llm.corpus import materialize_and_free_shuffle
from ledgersift.operators.skew import HotKeys, lookup
from ledgersift.sources.incremental import AppendTable, JobTableStore

_MATCHES_TYPE = "array<struct<rule_version:string,start:int,end:int>>"
_SCAN_SCHEMA = f"blob binary, rule_versions array<string>, matches {_MATCHES_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    Finds leftmost non-overlapping matches whose ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        definition = (self.kind, self.pattern, self.min_length, self.group)
        return hashlib.sha256(repr(definition).encode()).hexdigest()[:12]

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[\w-]{8,2000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)


class SecretScanStore:
    """Stores scan results under ``root``. An interrupted scan leaves the table unchanged."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._scans = AppendTable(JobTableStore(spark, root), "scans", _SCAN_SCHEMA)

    def entries(self) -> DataFrame:
        """Return one row per blob scan, with the rule versions applied and their matches."""
        return self._scans.read()

    def scan(
        self,
        versions_df: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        by: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``origin``, ``blob`` (text hash) and ``findings`` of each input row.

        ``origin`` is a struct of the ``by`` columns, such as path and commit. Each finding has a
        ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Findings are
        sorted by start, then by rule.

        Null text is treated as empty, and long text is scanned in full. Duplicate rows and rows
        with nulls in ``by`` each get their own findings. Other columns are ignored. Empty input
        produces empty output.
        """
        origin = struct(*map(named, by)).alias("origin")
        blob = unhex(sha2(corpus.text(), 256)).alias("blob")
        contents_df = versions_df.select(
            origin, blob, corpus.text_bytes().alias("content")
        )
        origins_df = materialize_and_free_shuffle(contents_df.drop("content"))
        unscanned_df = materialize_and_free_shuffle(self._unseen(origins_df, rules))
        if not unscanned_df.isEmpty():
            join_keys = ["holder", "blob"]
            origin_hash = xxhash64("origin").alias("holder")
            hot_keys = HotKeys(origins_df.select(origin_hash, "blob"), *join_keys)
            pending_df = lookup(
                contents_df.select(origin_hash, "blob", "content"),
                unscanned_df,
                join_keys,
                hot=hot_keys,
            )
            scanned_df = _run_rules(pending_df, rules)
            self._scans.append(scanned_df.dropDuplicates(["blob"]))
        matches_df = _flatten_by_blob(
            self.entries().where(size("matches") > 0), "matches"
        )
        return lookup(origins_df, matches_df, "blob", "left").select(
            "origin",
            lower(F.hex("blob")).alias("blob"),
            _filter_current_matches(rules).alias("findings"),
        )

    def _unseen(self, origins_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs that still need scanning, with their missing ``rule_versions``.

        ``holder`` is the hash of the one origin from which the blob's content will be read.
        """
        blobs_df = origins_df.groupBy("blob").agg(
            F.min(xxhash64("origin")).alias("holder")
        )
        history_df = blobs_df.join(
            _flatten_by_blob(self.entries(), "rule_versions"), "blob", "left"
        )
        missing_versions = array_except(
            _versions(rules), coalesce("rule_versions", array())
        )
        return history_df.withColumn("rule_versions", missing_versions).where(
            size("rule_versions") > 0
        )


def _versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _flatten_by_blob(entries_df: DataFrame, col_name: str) -> DataFrame:
    """Concatenate an array column per blob. A blob has at most one entry per rule version."""
    return entries_df.groupBy("blob").agg(
        flatten(collect_list(col_name)).alias(col_name)
    )


def _run_rules(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    def scan_batches(batches):
        for batch in map(_deduplicate_blobs, batches):
            matches = []
            for content, versions in zip(
                batch["content"], batch["rule_versions"].to_pylist()
            ):
                text = content.as_py().decode(errors="replace")
                matches.append(
                    [
                        (v, *span)
                        for v in versions
                        for span in rules_by_version[v].spans(text)
                    ]
                )
            scanned = batch.select(["blob", "rule_versions"])
            yield scanned.append_column("matches", pa.array(matches, matches_type))

    return blobs_df.mapInArrow(scan_batches, _SCAN_SCHEMA)


def _deduplicate_blobs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per blob. Duplicates occur when the blob's source row is repeated."""
    index_by_blob = {blob: i for i, blob in enumerate(batch["blob"].to_pylist())}
    return batch.take(pa.array(index_by_blob.values(), pa.int32()))


def _filter_current_matches(rules: Sequence[Rule]) -> Column:
    """Convert ``matches`` to sorted findings, dropping rule versions that are not in ``rules``."""
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def add_rule_position(match: Column) -> Column:
        rule_position = array_position(_versions(rules), match.rule_version).cast("int")
        return struct(
            match.start.alias("start"),
            rule_position.alias("no"),
            match.end.alias("end"),
        )

    def to_finding(match: Column) -> Column:
        kind = element_at(kinds, match.no).alias("kind")
        return struct(kind, match.start.alias("start"), match.end.alias("end"))

    current_matches = F.filter(
        transform("matches", add_rule_position), lambda match: match.no > 0
    )
    return coalesce(transform(sort_array(current_matches), to_finding), array())
