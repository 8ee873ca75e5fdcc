"""Property tests: upserts produce the same tables regardless of input batching, ordering and duplication."""

from collections import defaultdict
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from playa.jobs import gold
from playa.schemas import COUNTY_WEATHER, DROUGHT_RECORDS
from playa.tables import Lakehouse, specs
from tests.builders import at, fetch, record
from tests.support import assert_same_rows

# Sample from small value sets to produce key collisions, version ties and weeks that span a year boundary.
COUNTY_NAME_STRATEGY = st.sampled_from(["Ash County", "Elm County"])
ARRIVAL_DATE_STRATEGY = st.sampled_from(["2026-01-09", "2026-02-01"])
RECORD_STRATEGY = st.builds(
    record,
    st.sampled_from(["2025-12-30", "2026-01-06"]),
    st.sampled_from([100, 200, "n/a"]),
    ARRIVAL_DATE_STRATEGY,
    county=COUNTY_NAME_STRATEGY,
    fips=st.sampled_from(["01001", "1001"]),
)
FETCH_STRATEGY = st.builds(
    fetch,
    st.sampled_from(["2025-12-31", "2026-01-01", "2026-01-01 07:00", "2026-01-06"]),
    ARRIVAL_DATE_STRATEGY,
    COUNTY_NAME_STRATEGY,
    prcp=st.integers(0, 99).map(float),
)


@st.composite
def deliveries(draw):
    """Generate batches of records and fetches, sampled with replacement.

    Fetches with the same county and timestamps are exact duplicates.
    """
    records = draw(st.lists(RECORD_STRATEGY, min_size=8, max_size=8))
    fetches = draw(
        st.lists(
            FETCH_STRATEGY,
            min_size=8,
            max_size=8,
            unique_by=lambda row: str(row | {"prcp": None}),
        )
    )
    batch_strategy = st.tuples(
        *(
            st.lists(st.sampled_from(rows), min_size=4, max_size=8)
            for rows in (records, fetches)
        )
    )
    return draw(st.lists(batch_strategy, min_size=2, max_size=3))


def compute_expected_gold(records: list[dict], fetches: list[dict]) -> list[tuple]:
    valid_records = [row for row in records if row["dsci"].isdigit()]
    sorted_rows = sorted(
        valid_records, key=lambda row: (row["landed_at"], row["dsci"], row["county"])
    )
    latest_records = {(row["fips"], row["mapdate"]): row for row in sorted_rows}
    sorted_rows = sorted(fetches, key=lambda row: (row["fetched_at"], row["obs_time"]))
    daily_precipitation = {
        (row["county_name"], row["obs_time"].date()): row["prcp"] for row in sorted_rows
    }
    weekly_totals = defaultdict(float)
    for drought_row in latest_records.values():
        tuesday = at(drought_row["mapdate"]).date()
        for day_key in [
            (drought_row["county"], tuesday + timedelta(days=offset))
            for offset in range(7)
        ]:
            if day_key in daily_precipitation:
                weekly_totals[
                    drought_row["county"], tuesday, int(drought_row["dsci"])
                ] += daily_precipitation[day_key]
    return [(*key, total) for key, total in weekly_totals.items()]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(batches=deliveries())
def test_gold_table_and_view_match_full_recompute(spark, frame, batches):
    lake = Lakehouse.scratch(spark)
    gold.publish_view(lake)
    for records, fetches in batches:
        gold.load_and_refresh(
            lake, frame(records, DROUGHT_RECORDS), frame(fetches, COUNTY_WEATHER)
        )

    all_records, all_fetches = (
        [row for batch in feed for row in batch] for feed in zip(*batches, strict=True)
    )
    expected = compute_expected_gold(all_records, all_fetches)
    for result_df in (lake.table(specs.GOLD).read(), lake.view(gold.GOLD_VIEW)):
        assert_same_rows(
            result_df.select("county", "map_date", "dsci", "weekly_percipitation"),
            expected,
        )
