"""Hash trees find exactly the records that differ."""

import random

from tripmill.llm import fixity

SCHEMA = "archive long, offset long, record string"


def test_damage_is_found(spark):
    rng = random.Random(14)
    ours = [(k % 3, k * 40_000, f"record {k}") for k in range(900)] + [(5, 0, "a"), (5, 0, "a"), (6, 7, None)]
    theirs, wanted = [], set()
    for archive, offset, record in ours:
        luck = rng.random() if archive < 2 else 1.0
        if luck < 0.02:
            wanted.add((archive, offset, "missing"))
        elif luck < 0.04:
            wanted.add((archive, offset, "changed"))
            theirs.append((archive, offset, record + "!"))
        else:
            theirs.append((archive, offset, record))
    theirs.append((9, 3, "new"))
    wanted.add((9, 3, "extra"))
    found = fixity.audit(*(spark.createDataFrame(rows, SCHEMA) for rows in (ours, theirs))).collect()
    assert len(wanted) > 10 and {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_layout_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "u", "é"), (2, None, None), (7, "v", "x")], "page_id long, url string, html string")
    rows = sorted(fixity.archive_records(pages, 5).collect())
    assert [(r.archive, r.offset) for r in rows] == [(0, 0), (0, rows[0].length), (1, 0)]
    assert rows[0].length == len(rows[0].record.encode()) and "Content-Length: 2\r\n" in rows[0].record
    empty = spark.createDataFrame([], SCHEMA)
    assert fixity.audit(empty, empty).count() == 0
