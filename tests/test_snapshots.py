"""Change feeds from two extracts: applied to the earlier one they give the later one."""

from __future__ import annotations

from martkit.plans.snapshots import snapshot_changes


def test_changes_lead_from_one_extract_to_the_next(spark):
    earlier = [(1, "a", 1), (2, "b", None), (3, None, 3), (4, "d", 4), (5, None, None)]
    later = [(1, "a", 1), (2, "b", 2), (3, "", None), (5, None, None), (6, None, None), (7, "A ", 1)]
    frames = [spark.createDataFrame(rows, "id bigint, name string, n int") for rows in (earlier, later)]
    changes = snapshot_changes(*frames, "id").collect()
    assert {r.id: (r.op, r.changed_columns) for r in changes} == {
        2: ("update", ["n"]), 3: ("update", ["name", "n"]), 4: ("delete", []), 6: ("insert", []), 7: ("insert", [])}
    rows = {r[0]: r for r in earlier}
    for r in changes:
        rows.pop(r.id, None)
        if r.op != "delete":
            rows[r.id] = (r.id, r.name, r.n)
    assert sorted(rows.values()) == later
    assert snapshot_changes(frames[1], frames[1], "id").collect() == []
