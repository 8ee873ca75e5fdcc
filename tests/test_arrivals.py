"""Test that scheduled incremental loads skip only rows that a previous run has already loaded."""

import pytest

from playa.jobs.arrivals import ArrivalLedger
from playa.jobs.weather import upsert_fetches
from playa.schemas import COUNTY_WEATHER
from playa.tables import specs
from tests.builders import fetch

HISTORY = [
    fetch("2026-01-01", "2026-01-10"),
    fetch("2026-01-05", "2026-01-15", tavg=1.0),
]


@pytest.fixture
def rows_loaded(lake, frame):
    def run_load(fetches, commit=True):
        ledger = ArrivalLedger(lake)
        pending_df = ledger.unloaded("county_weather", frame(fetches, COUNTY_WEATHER))
        if commit:
            upsert_fetches(lake, pending_df)
            ledger.commit()
        return pending_df.count()

    assert run_load(HISTORY) == 2
    return run_load


def test_load_starts_at_earliest_changed_arrival_date(rows_loaded):
    assert rows_loaded([*HISTORY, fetch("2026-01-02", "2026-01-12")], commit=False) == 2
    assert (
        rows_loaded(
            [HISTORY[0], fetch("2026-01-05", "2026-01-15", tmin=1.0)], commit=False
        )
        == 1
    )
    assert rows_loaded([*HISTORY, fetch("2026-01-06", "2026-01-16")], commit=False) == 1
    assert rows_loaded(HISTORY) == 0


def test_truncated_table_is_fully_reloaded(lake, rows_loaded):
    lake.table(specs.WEATHER).truncate()
    assert rows_loaded(HISTORY) == lake.read(specs.WEATHER).count() == 2
