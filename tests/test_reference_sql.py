"""Every query with reference SQL returns what that SQL returns, on regular and odd tables."""

import pytest

from starloom import runs
from starloom.plans import reference_sql
from tests.compare import diff, duckdb_rows
from tests.conftest import tables

ORDERED = {"session_playlist", "song_listeners"}
# The odd tables hold guest plays that match the catalog; the upsert star declares
# its fact's user id not null, so those loads must stop at the gate.
ODD_GATED = {"music_upsert_load", "music_upsert_restart"}


def _check(spark, name, scale):
    folder = tables(scale)
    df = getattr(runs, name)(spark, folder)
    rows = df.collect()
    ref_cols, ref_rows = duckdb_rows(reference_sql.reference_sql(name), folder)
    problem = diff(df.columns, rows, ref_cols, ref_rows, ordered=name in ORDERED)
    assert problem is None, f"{name} at {scale}: {problem}"


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_small(spark, name):
    _check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", [n for n in reference_sql.names() if n not in ODD_GATED])
def test_matches_reference_odd(spark, name):
    _check(spark, name, "odd")
