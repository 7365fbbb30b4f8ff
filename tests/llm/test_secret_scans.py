"""SecretScanStore matches a direct scan and scans each blob once per rule version.

All credentials in this file are fake test data.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode

from ledgersift.llm import queries
from ledgersift.llm.corpus import read_table
from ledgersift.llm.secret_scans import BASE_RULES, SecretScanStore
from ledgersift.runtime import create_small_dataframe
from tests.build import Stopped, stop_at_commit
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, with_clashing_columns

ACCESS_KEY = "AKIA" + "MADEUP00" * 2


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretScanStore(spark, str(tmp_path))


def spans(scanned_df) -> list[tuple]:
    return [
        (*row.origin, list(map(tuple, row.findings))) for row in scanned_df.collect()
    ]


def count_scans(store) -> int:
    return store.entries().select(explode("rule_versions")).count()


def test_scan_applies_rules_and_handles_edge_cases(spark, ledger):
    cases = [
        (1, "😀 API_Key = 'abcdef'", [("assign", 2, 19)]),
        (2, "secret: token: abcdefg, paſſword=abcdef", []),
        (3, "token=" + "a1" * 12, [("assign", 0, 30), ("hex", 6, 30)]),
        (4, f"{ACCESS_KEY[:-1]} {'f' * 23}", []),
        (5, "x " * 500_000 + ACCESS_KEY, [("access", 1_000_000, 1_000_020)]),
        (6, "ftp://me:madeup@example.org", [("url_password", 3, 16)]),
        *[(None, ACCESS_KEY, [("access", 0, 20)])] * 2,
        (7, None, []),
        (7, "", []),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    assert ledger.scan(docs.limit(0)).isEmpty()
    assert_rows_equal(
        spans(ledger.scan(docs)), [(doc_id, findings) for doc_id, _, findings in cases]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_only_new_blobs_and_changed_rules_are_scanned(spark, ledger, tmp_path):
    def scan(rows, rules):
        history_df = create_small_dataframe(
            spark, rows, "path string, commit int, text string"
        )
        return spans(
            SecretScanStore(spark, str(tmp_path)).scan(
                history_df, rules, ["path", "commit"]
            )
        )

    leak = [("assign", 0, 15)]
    history = [
        ("a", 1, "password=madeup"),
        ("a", 2, "cleaned"),
        ("copy", 2, "password=madeup"),
    ]
    assert_rows_equal(
        scan(history, BASE_RULES), [("a", 1, leak), ("a", 2, []), ("copy", 2, leak)]
    )
    assert count_scans(ledger) == 2 * 3

    history += [("moved", 3, "password=madeup"), ("b", 3, "new")]
    assert ("moved", 3, leak) in scan(history, BASE_RULES)
    assert count_scans(ledger) == 3 * 3

    stricter_rules = (replace(BASE_RULES[0], min_length=7), *BASE_RULES[1:])
    assert not any(findings for *_, findings in scan(history, stricter_rules))
    assert ("a", 1, leak) in scan(history, BASE_RULES)
    assert count_scans(ledger) == 3 * 4


@pytest.mark.usefixtures("like_a_cluster")
def test_heavily_duplicated_row_has_one_entry_and_keeps_all_findings(spark, ledger):
    docs = documents(
        spark, [*[(None, ACCESS_KEY)] * 300, *((i, f"n{i}") for i in range(600))]
    )
    expected = [*[(None, [("access", 0, 20)])] * 300, *((i, []) for i in range(600))]
    assert_rows_equal(spans(ledger.scan(docs.repartition(4), BASE_RULES)), expected)
    assert count_scans(ledger) == 601 * 3


def test_interrupted_scan_can_be_retried(spark, ledger):
    docs = documents(spark, [(1, ACCESS_KEY)])
    with stop_at_commit(), pytest.raises(Stopped):
        ledger.scan(docs)
    assert count_scans(ledger) == 0
    assert spans(ledger.scan(docs)) == [(1, [("access", 0, 20)])]


def test_query_matches_direct_scan(spark, sample_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {"assign": (assignment_pattern, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20)}
    rules["hex"] = ("[0-9a-f]+", 0, 24)
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    ):
        findings = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*finding)
            for finding in sorted(findings, key=lambda x: x[1])
        )
        counts = [sum(finding[0] == kind for finding in findings) for kind in rules]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    assert_rows_equal(
        queries.secret_findings(spark, sample_dir).drop("spans"), expected
    )
