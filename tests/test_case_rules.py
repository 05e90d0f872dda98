"""Hand-made case rows covering each sync rule: fan-out, null keys, tied notes, equal
times, retries, in-flight cases, a null status with a current stamp, a lower-case prefix,
soft deletion, and XML metacharacters in a note."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from datetime import datetime

import pytest

from caseflow import entrypoints as jobs
from caseflow.plans import dispatch, monitoring, summary
from caseflow.sources.store import TableStore
from caseflow.sources.tables import CaseTables
from conftest import write_tables


def cid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def at(hhmm: str) -> datetime:
    h, m = hhmm.split(":")
    return datetime(2024, 1, 1, int(h), int(m))


# Case rows made up for the test, one per rule being exercised.
CASES = [
    # n, voc_no, status, updated, deleted, sub_issue, last run, last status
    (1, "C001", "NEW", "10:00", False, "s1", None, None),           # never sent, two details
    (2, "C002", "NEW", "10:01", False, None, "10:00", "COMPLETE"),  # edited, null key, tied notes
    (3, "C003", "DONE", "10:02", False, "s2", "10:02", "COMPLETE"),  # equal times, two mappings
    (4, "C004", "GONE", "10:03", False, "s9", "11:00", "ERROR"),    # retry, no lookup matches
    (5, "C005", "NEW", "10:04", False, "s1", "11:00", "IN_PROGRESS"),  # in flight
    (6, "C006", "NEW", "10:05", False, "s1", "11:00", None),        # current stamp, null status
    (7, "c007", "NEW", "09:00", False, "s1", None, None),           # lower-case prefix
    (8, "C008", "NEW", "10:06", True, "s1", None, None),            # soft-deleted
    (9, "C009", "NEW", "10:07", False, "s1", None, None),           # sixth in line
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    cases = [dict(id=cid(n), voc_no=no, status=st, updated_at=at(u), created_at=at("08:00"),
                  is_deleted=d, request_type="r", topic="t", issue="i", sub_issue=s,
                  last_run_date=at(r) if r else None, last_run_status=ls)
             for n, no, st, u, d, s, r, ls in CASES]
    details = [dict(id="d1", voc_master_id=cid(1)), dict(id="d2", voc_master_id=cid(1)),
               dict(id="d3", voc_master_id=cid(2))]
    mappings = [dict(id=i, request_type_id="r", topic_id="t", issue_id="i", sub_issue_id=s,
                     request_type_name=a, topic_name=b, issue_name=c_, sub_issue_name=d_,
                     cc_code=cc)
                for i, s, a, b, c_, d_, cc in [
                    (1, "s1", "A", "B", "C", "D", "X1"), (2, None, "A", "B", "C", None, "X2"),
                    (3, "s2", "A", None, "", "D", "X3"), (4, "s2", None, None, None, None, "X4")]]
    statuses = [dict(id=1, status_en="NEW", cc_maping="N"), dict(id=2, status_en="DONE", cc_maping="D")]
    notes = [dict(id=i, voc_master_id=case, detail=text, created_at=at(t))
             for i, case, text, t in [
                 ("t1", cid(1), "old", "10:00"), ("t2", cid(1), "a & <b>", "10:30"),
                 ("t3", cid(2), "tie-a", "10:00"), ("t4", cid(2), "tie-b", "10:00"),
                 ("t5", cid(99), "orphan", "10:00")]]
    write_tables(spark, folder, {"cases": cases, "case_details": details,
                                 "taxonomy_map": mappings, "status_map": statuses,
                                 "tracking_notes": notes, "send_results": [], "work_items": []})
    return CaseTables(spark, folder)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_due_cases(tables):
    due = monitoring.due_prefix_cases(tables)
    assert sorted(r.voc_no for r in due.collect()) == ["C001", "C002", "C004", "C005", "C008", "C009"]


def test_first_batch_of_five(tables, scratch):
    picked = dispatch.dispatch(tables, TableStore(tables.spark, scratch), datetime(2024, 1, 2))
    assert [r.voc_no for r in picked.orderBy("queue_order").collect()] == [
        "C001", "C002", "C004", "C005", "C008"]


def test_summary_rows(tables):
    got = rows(summary.case_summary(tables), "voc_no", "cc_code", "desc", "status", "cc_maping",
               "detail", "created_at")
    expected = sorted([
        ("C001", "X1", "A > B > C > D", "NEW", "N", "a & <b>", at("10:30")),
        ("C001", "X1", "A > B > C > D", "NEW", "N", "a & <b>", at("10:30")),
        ("C002", None, "", "NEW", "N", "tie-b", at("10:00")),
        ("C003", "X3", "A >  > D", "DONE", "D", None, None),
        ("C003", "X4", "", "DONE", "D", None, None),
        ("C004", None, "", "GONE", None, None, None),
    ] + [(no, "X1", "A > B > C > D", "NEW", "N", None, None)
         for no in ("C005", "C006", "C008", "C009")], key=repr)
    assert sorted(got, key=repr) == expected


def test_payload_keeps_lowest_mapping(tables):
    got = {r.voc_no: r for r in summary.case_payload(tables).collect()}
    assert len(got) == 9
    assert got["C003"].cc_code == "X3"
    assert got["C001"].detail == "a & <b>"


GOLDEN_C001 = (
    '<?xml version="1.0" encoding="utf-8"?>\n'
    '<soap:Envelope xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" '
    'xmlns:xsd="http://www.w3.org/2001/XMLSchema" '
    'xmlns:soap="http://schemas.xmlsoap.org/soap/envelope/">\n'
    "  <soap:Body>\n"
    "    <VocData>\n"
    "      <VocNo>C001</VocNo>\n"
    "      <CcCode>X1</CcCode>\n"
    "      <Description>A > B > C > D</Description>\n"
    "      <Status>NEW</Status>\n"
    "      <TrackingDetail>a &amp; &lt;b></TrackingDetail>\n"
    "    </VocData>\n"
    "  </soap:Body>\n"
    "</soap:Envelope>"
)


def test_golden_envelope(tables):
    envelopes = {r.id: r.envelope for r in summary.soap_envelopes(tables).collect()}
    assert envelopes[cid(1)] == GOLDEN_C001
    raw = {r.id: r.envelope for r in summary.soap_envelopes(tables, escape=False).collect()}
    assert raw[cid(1)] == GOLDEN_C001.replace("a &amp; &lt;b>", "a & <b>")
    body = ET.fromstring(envelopes[cid(1)]).find(".//VocData")
    assert body.find("TrackingDetail").text == "a & <b>"


def test_unsafe_payloads_are_exactly_the_changed_envelopes(tables):
    unsafe = {r.id for r in summary.unsafe_xml_payloads(tables).collect()}
    escaped = {r.id: r.envelope for r in summary.soap_envelopes(tables).collect()}
    raw = {r.id: r.envelope for r in summary.soap_envelopes(tables, escape=False).collect()}
    assert unsafe == {k for k in escaped if escaped[k] != raw[k]} == {cid(1)}


def test_prefix_wildcards(tables):
    def numbers(prefix):
        return sorted(r.voc_no for r in monitoring.prefix_cases(tables, prefix).collect())
    assert numbers("C") == ["C001", "C002", "C003", "C004", "C005", "C006", "C008", "C009"]
    assert numbers("_00") == ["C001", "C002", "C003", "C004", "C005", "C006", "C008", "C009",
                              "c007"]
    assert numbers("C%9") == ["C009"]
    assert numbers(r"C\0") == numbers("C0")
    assert numbers(r"\_") == []


def test_claim_then_second_pass_sends_only_failures(spark, tables, scratch):
    store = TableStore(spark, scratch)
    state = dispatch.sync_cycle(tables, store, datetime(2024, 1, 2), receiver=None)
    got = {r.id: r.last_run_status for r in state.collect()}
    # Without recorded answers every send succeeds.
    assert all(got[cid(n)] == "COMPLETE" for n in (1, 2, 4, 5, 8, 9))
    assert got[cid(6)] is None and got[cid(3)] == "COMPLETE"


def test_release_makes_in_flight_cases_due_again(spark, tables, scratch):
    state = dispatch.release_claims(tables, TableStore(spark, scratch))
    got = {r.id: (r.last_run_status, r.last_run_date) for r in state.collect()}
    assert got[cid(5)] == (None, None)
    assert got[cid(4)] == ("ERROR", at("11:00"))


def test_entrypoint_reads_folder(spark, tables):
    assert jobs.case_table_scan(spark, tables.folder).count() == 9
