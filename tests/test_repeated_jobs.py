"""History jobs run again and again into one folder, whatever their log holds."""

from __future__ import annotations

import pytest

from editpulse.plans import history_jobs as jobs

GOOD = "REVISION 7 {} Some_Title 2005-03-04T05:06:07Z Some_User 12"
LOGS = {
    "mixed": [GOOD.format(1), "broken line", GOOD.format(2)],
    "clean": [GOOD.format(1), GOOD.format(2)],
    "broken": ["broken line", ""],
    "empty": [],
}


@pytest.mark.parametrize("kind", LOGS)
def test_history_batch_repeats(spark, scratch, kind):
    rows = [("log.txt", 100 * i, line) for i, line in enumerate(LOGS[kind])]
    lines = spark.createDataFrame(rows, "src_file string, byte_offset bigint, value string")
    seen = set()
    for _ in range(3):
        tables = jobs.run_history_batch(lines, scratch)
        edits = jobs.edit_table(spark, tables)
        seen.add(tuple(sorted(row["revid"] for row in edits.collect())))
    assert seen == {tuple(str(i + 1) for i in range(sum(line.startswith("REVISION") for line in LOGS[kind])))}


def test_change_audit_compares_with_the_dump_however_loads_are_grouped(spark, scratch):
    def lines(load_id, *titles):
        rows = [(load_id, "log.txt", 100 * i, f"REVISION 7 {i} {title} 2005-03-04T05:06:07Z Some_User 12")
                for i, title in enumerate(titles) if title]
        return spark.createDataFrame(rows, "load_id int, src_file string, byte_offset bigint, value string")

    dump = lines(0, "A", "A", "A", None).drop("load_id")
    loads = [lines(1, "B", "B", None, "A"), lines(2, "A", "C", None, "B")]
    found = []
    for folder, groups in (("one", [loads[0].union(loads[1])]), ("two", loads)):
        jobs.load_history(dump, f"{scratch}/{folder}")
        for group in groups:
            tables = jobs.apply_history_updates(group, f"{scratch}/{folder}")
        changed = jobs.changed_revisions(spark, tables).select("revid", "old_arttitle", "new_arttitle", "load_id")
        found.append([tuple(row) for row in changed.collect()])
    assert found == [[("1", "A", "C", 2)]] * 2
