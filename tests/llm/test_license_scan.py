"""License notices in made-up documents."""

from tempora.llm.license_notices import NOTICES
from tempora.llm.license_scan import scan_licenses

AROUND = "the lamp by the river was lit again and " * 30


def test_every_notice_is_found_and_nothing_else(spark):
    rows = [(i, AROUND[:i * 37] + "\n" + text.upper().replace(" ", "  ") + "\n" + AROUND) for i, (_, text) in enumerate(NOTICES)]
    rows += [(100, AROUND), (101, None), (102, ""), (103, "the license of the old bridge was granted"), (0, rows[0][1])]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(NOTICES)}
    assert all(r.doc_id < 100 and r.share >= 0.8 for r in found)
    assert len(found) == len({(r.doc_id, r.license) for r in found})


def test_a_damaged_notice_needs_most_of_its_words(spark):
    words = NOTICES[2][1].split()
    rows = [(1, " ".join([*words[:20], "here", *words[21:]])), (2, " ".join(words[:25])), (3, AROUND)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1}
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_versions_and_short_notices_are_told_apart(spark):
    gpl = "This work is licensed under the GNU General Public License, version {}."
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}."
    texts = [gpl.format(3), gpl.format(2), gpl.format(1), mpl.format("2.0"), mpl.format("1.1"), gpl.format(2) + AROUND + gpl.format(3),
             "(c) the author. ALL RIGHTS\nRESERVED", "Overall rights reserved", "all rights are reserved"]
    rows = [(i, f"{AROUND}\n{text}") for i, text in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {
        (0, "GPL-3.0"), (1, "GPL-2.0"), (3, "MPL-2.0"), (5, "GPL-2.0"), (5, "GPL-3.0"), (6, "All-Rights-Reserved")}
