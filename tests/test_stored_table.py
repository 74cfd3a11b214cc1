"""Tables kept as whole rows plus change files; all rows are made up."""

import pytest
from cardlake.sources.stored_table import StoredTable
from cardlake.sources.tables import Tables

SCHEMA = "id string, n long"


def state(table):
    return {r.id: r.n for r in table.read().collect()}


def test_changes_lie_over_whole_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "id", SCHEMA, buckets=4)
    make = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert state(table) == {} and table.compact() == []
    table.create(make([(str(i), i) for i in range(100)]))
    table.upsert(make([("5", 50), ("new", 1)]))
    table.upsert(make([("5", 51), ("6", None)]))
    table.delete(make([("7", 0), ("unknown", 0)]).select("id"))
    table.upsert(make([]))
    expected = {str(i): i for i in range(100)} | {"5": 51, "6": None, "new": 1}
    del expected["7"]
    assert state(table) == expected
    touched = {c.bucket for c in table.commits() if not c.whole}
    assert set(table.compact(0)) == touched and state(table) == expected and table.compact(0) == []
    table.delete(make(list(expected.items())).select("id"))
    table.compact()
    assert state(table) == {}
    table.upsert(make([("7", 8)]))
    assert state(table) == {"7": 8}


def test_a_write_that_stops_before_its_commit_is_not_read(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path / "t"), "id", SCHEMA, buckets=2)
    table.create(spark.createDataFrame([("a", 1)], SCHEMA))
    with monkeypatch.context() as m:
        m.setattr(StoredTable, "_commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.upsert(spark.createDataFrame([("a", 2)], SCHEMA))
    assert state(table) == {"a": 1}
