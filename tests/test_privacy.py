"""Copies without names against plain Python; who is who stays comparable."""

import pytest

from toolcrib.functions.text import WHITESPACE
from toolcrib.operators import privacy
from toolcrib.plans import privacy_jobs
from toolcrib.schemas import NOTES


def plain_entry(entry, names):
    """Replace names from left to right, the longest first."""
    out, at = "", 0
    while at < len(entry):
        hit = max((n for n in names if entry[at:at + n[1]].lower() == n[0] and not (at and entry[at - 1].isalnum())
                   and not entry[at + n[1]:at + n[1] + 1].isalnum()), key=lambda n: n[1], default=None)
        out += "[name]" if hit else entry[at]
        at += hit[1] if hit else 1
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_copies_keep_who_is_who(spark, request, folder, tmp_path):
    base_dir = request.getfixturevalue(folder)
    copies = privacy_jobs.run_sharing(spark, base_dir, f"{tmp_path}/copies", f"{tmp_path}/map")
    assert copies.columns == list(privacy_jobs.COLUMNS)
    got = {(r.source, r.id): r for r in copies.collect()}
    persons, names, rows = {}, set(), 0
    tables = {n: spark.read.parquet(f"{base_dir}/{n}.parquet").collect() for n in ("ledger", "requests", "notes", "users")}
    for name in [r.user_name for t in ("ledger", "requests", "notes") for r in tables[t]] + [r.name for r in tables["users"]]:
        if name not in (None, "", "Guest") and name.strip(WHITESPACE):
            names.add((name.strip(WHITESPACE).lower(), len(name.strip(WHITESPACE))))
    for source in ("ledger", "requests", "notes"):
        for row in {r.id: r for r in tables[source]}.values():
            copy, rows = got[source, row.id], rows + 1
            assert copy.ts == row.ts
            if row.user_name in (None, "", "Guest"):
                assert copy.person == row.user_name
            else:
                assert persons.setdefault(row.user_name, copy.person) == copy.person != row.user_name
    assert len(got) == copies.count() == rows and len(set(persons.values())) == len(persons)
    for note in tables["notes"][:150]:
        assert got["notes", note.id].entry == (note.entry and plain_entry(note.entry, names)), note.entry


def test_names_in_entries(spark):
    # Made-up names and log entries.
    names = spark.createDataFrame([("Ana",), (" Ana Bo ",), ("(Cy)",), ("O'Dee",), (" ",), ("é",)], "name string")
    entries = ["ANA took 2, ana bo 3; Anabel none, 5ana", "(cy) and cy, o'dee's x", None, "", "é éa Ana", "ana ana bob"]
    notes = spark.createDataFrame([(i, "bags", None, e, None) for i, e in enumerate(entries)], NOTES)
    got = [r.entry for r in privacy.without_names(notes, names).orderBy("id").collect()]
    assert got == ["[name] took 2, [name] 3; Anabel none, 5ana", "[name] and cy, [name]'s x", None, "", "[name] éa [name]", "[name] [name] bob"]
