"""Hand-worked release-rule cases, one item per situation (made-up items)."""

from __future__ import annotations

import pytest

from landing import Landing, body, pipeline_scan, ts
from stagegate.plans import publish, scan

AS_OF = ts("2026-03-10T12:00:00")


def change(name, ws=None, remote=None, conflict=None, type_="Report"):
    c = {"itemMetadata": {"itemIdentifier": {"objectId": f"id-{name}"}, "displayName": name, "itemType": type_}}
    if ws:
        c["workspaceChange"] = ws
    if remote:
        c["remoteChange"] = remote
    if conflict is not None:
        c["conflictType"] = conflict
    return c


def item(name, type_="Report"):
    return {"id": f"x-{name}", "displayName": name, "type": type_}


def operation(op_id, status, target, end):
    return {"id": op_id, "type": "Deploy", "status": status, "executionStartTime": "2026-03-09T10:00:00Z",
            "executionEndTime": end, "sourceStageId": "p1-s0" if target == "p1-s1" else "p1-s1",
            "targetStageId": target, "performedBy": {"id": "user-1"}}


def detail(op_id, name, step_status="Succeeded"):
    return {"id": op_id, "status": "Succeeded", "executionPlan": {"steps": [
        {"status": step_status, "preDeploymentDiffState": "Different",
         "sourceAndTarget": {"sourceItemId": f"id-{name}", "sourceItemDisplayName": name, "itemType": "Report"}}]}}


@pytest.fixture(scope="module")
def handworked(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("handworked"))
    land = Landing()
    ids = pipeline_scan(land, 1, "p1", AS_OF)
    land.add("status_docs", 1, ids["dev"], AS_OF, body({"workspaceHead": "h1", "remoteCommitHash": "h2", "changes": [
        change("a", ws="Modified"), change("b", ws="Modified"), change("c", ws="Modified"),
        change("d", ws="Added"), change("g", ws="Modified", remote="Modified"), change("h", remote="Modified"),
        change("i", ws="", conflict="None"), change("j", conflict="")]}))
    land.add("item_page_docs", 1, ids["test"], "Test", 0, AS_OF, body({"value": [
        item("b"), item("c"), item("d"), item("e"), item("f"), item("j"), item("k"), item("l")]}))
    land.add("item_page_docs", 1, ids["prod"], "Prod", 0, AS_OF, body({"value": [item("c"), item("e"), item("f")]}))
    ops = [operation("op-b", "Succeeded", "p1-s1", "2026-03-09T10:05:00Z"),
           operation("op-c", "Succeeded", "p1-s2", "2026-03-09T10:05:00Z"),
           operation("op-f", "Succeeded", "p1-s1", "2026-03-09T10:05:00Z"),
           operation("op-j", "Succeeded", "p1-s1", "2026-03-09T10:05:00Z"),
           operation("op-k", "Succeeded", "p1-s1", "2026-03-09T10:05:00Z"),
           operation("op-l", "Failed", "p1-s1", "2026-03-09T10:05:00Z")]
    land.add("operation_docs", 1, "p1", 0, AS_OF, body({"value": ops}))
    for op_id, name, st in (("op-b", "b", "Succeeded"), ("op-c", "c", "Succeeded"), ("op-f", "f", "Succeeded"),
                            ("op-j", "j", "Succeeded"), ("op-k", "k", "Failed"), ("op-l", "l", "Succeeded")):
        land.add("operation_detail_docs", 1, "p1", op_id, AS_OF, body(detail(op_id, name, st)))
    land.add("commit_docs", 1, ids["repo"], 0, AS_OF, body({"value": [
        {"commitId": "c-f", "author": {"email": "pat@example.test", "date": "2026-03-09T12:00:00Z"}, "comment": "f"},
        {"commitId": "c-i", "author": {"email": "pat@example.test", "date": "2026-03-09T12:00:00Z"}, "comment": "i"},
        {"commitId": "c-j", "author": {"email": "pat@example.test", "date": "2026-03-09T10:05:00Z"}, "comment": "j"}]}))
    for cid, name in (("c-f", "f"), ("c-i", "i"), ("c-j", "j")):
        land.add("commit_change_docs", 1, cid, AS_OF,
                 body({"changes": [{"item": {"path": f"/{name}.Report/definition.pbir"}, "changeType": "edit"}]}))
    land.write(spark, folder)
    rows = {r["name_key"]: r for r in scan.assessment(spark, folder).collect()}
    return folder, rows


def test_assessment_rows(handworked):
    _, rows = handworked
    assert sorted(rows) == list("abcdefghijl")


@pytest.mark.parametrize("key, state, flags, severity", [
    ("a", "Uncommitted", (True, False, False, False), "LOW"),
    ("b", "Uncommitted", (True, True, False, False), "MEDIUM"),
    ("c", "Uncommitted", (True, True, True, False), "HIGH"),
    ("d", "Uncommitted", (True, False, True, False), "MEDIUM"),
    ("e", "Unknown", (False, False, True, True), "CRITICAL"),
    ("f", "Unknown", (False, False, False, True), "CRITICAL"),
    ("g", "Conflict", (False, False, False, False), "NONE"),
    ("h", "NotInWorkspace", (False, False, False, False), "NONE"),
    ("i", "Committed", (False, False, False, False), "NONE"),
    ("j", "Committed", (False, False, False, False), "NONE"),
    ("l", "Unknown", (False, False, True, False), "MEDIUM"),
])
def test_rule_flags_and_severity(handworked, key, state, flags, severity):
    r = handworked[1][key]
    assert r["git_sync_state"] == state
    assert (r["v1_uncommitted_in_dev"], r["v2_promoted_while_dirty"], r["v4_direct_edit_test"],
            r["v4_direct_edit_prod"]) == flags
    assert r["severity"] == severity
    assert r["is_violation"] == (severity != "NONE")


def test_unknown_rows_carry_no_history(handworked):
    f = handworked[1]["f"]
    assert f["item_id"] is None and f["last_promoted_at"] is None and f["last_commit_at"] is None


def test_pending_needs_commit_after_promotion(handworked):
    rows = handworked[1]
    assert rows["i"]["pending_promotion"] is True
    assert rows["j"]["pending_promotion"] is False


def test_run_summary(spark, handworked, scratch):
    folder, _ = handworked
    s = publish.compliance_scan(spark, folder, target=scratch).collect()[0]
    assert (s["items_tracked"], s["uncommitted"], s["violations"], s["critical"], s["high"]) == (8, 4, 7, 2, 1)
    assert (s["promoted_while_dirty"], s["test_direct_edits"], s["prod_direct_edits"], s["pending"]) == (2, 4, 2, 1)
    assert s["sync_rate"] == 50.0 and s["action_required"] is True
