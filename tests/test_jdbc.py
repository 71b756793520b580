"""The queries and options of the database reader, without a database."""

from __future__ import annotations

import duckdb
import pytest

from armlog.model import OBSERVATIONS_SCHEMA
from armlog.sources import jdbc
from golden import log_rows

# Made-up names of a source with its own table and column names.
TABLES = jdbc.SourceTables(observations="app_value", columns={"id": "pk", "experiment_id": "study"})


@pytest.fixture()
def source():
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE app_value (pk BIGINT, study BIGINT, learner_id BIGINT, variable_id BIGINT, policy_id BIGINT, "
        "version_id BIGINT, value DOUBLE, text VARCHAR, timestamp TIMESTAMP)"
    )
    con.executemany("INSERT INTO app_value VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", log_rows())
    return con


@pytest.mark.parametrize(("wanted", "ids"), [(None, range(1, 27)), ([2, 3], [23, 24, 25]), ([], [])])
def test_queries_read_the_wanted_rows_under_the_librarys_names(source, wanted, ids):
    low, high = source.execute(jdbc.bounds_query(TABLES, wanted)).fetchone()
    assert (low, high) == ((ids[0], ids[-1]) if ids else (None, None))
    found = source.execute(jdbc.log_query(TABLES, high, wanted))
    assert [c[0] for c in found.description] == OBSERVATIONS_SCHEMA.names
    assert sorted(r[0] for r in found.fetchall()) == list(ids)


def test_rows_inserted_later_stay_out(source):
    source.execute("INSERT INTO app_value (pk, study) VALUES (99, 1)")
    assert source.execute(f"SELECT max(id) FROM ({jdbc.log_query(TABLES, 26)})").fetchone() == (26,)


def test_ranges_cover_all_ids():
    assert jdbc.range_options(5, 9, 4) == {"partitionColumn": "id", "lowerBound": "5", "upperBound": "10", "numPartitions": "4"}
    assert jdbc.range_options(5, 5, 4) == jdbc.range_options(None, None, 4) == {}


def test_all_queries_share_a_snapshot():
    plain = jdbc.reader_options("jdbc:x", {"user": "someone", "fetchsize": "5"})
    assert plain == {"url": "jdbc:x", "preferTimestampNTZ": "true", "user": "someone", "fetchsize": "5"}
    begin = jdbc.reader_options("jdbc:x", snapshot="00000003-0000001B-1")["sessionInitStatement"]
    assert begin.startswith("SET TRANSACTION ISOLATION LEVEL REPEATABLE READ;") and begin.endswith("'00000003-0000001B-1'")
    for snapshot, properties in (("1'; DROP", None), ("1-1", {"fetchsize": "0"})):
        with pytest.raises(ValueError):
            jdbc.reader_options("jdbc:x", properties, snapshot)
