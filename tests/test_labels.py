"""Property-based test of labels against a brute-force reference on generated fleets."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.operators.labels import with_label
from hangarcast.runtime import create_literal_table
from tests.compare import assert_same_rows

AIRCRAFT_DAYS = st.lists(
    st.tuples(
        st.sampled_from(["A", "a", "A "]),
        st.dates(date(2020, 2, 20), date(2020, 3, 10)),
    ),
    max_size=40,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(days=AIRCRAFT_DAYS, events=AIRCRAFT_DAYS, horizon=st.integers(1, 10))
def test_labels_match_brute_force_event_search(spark, days, events, horizon):
    def compute_expected_label(aircraft, day):
        return int(
            any(
                (aircraft, day + timedelta(offset)) in events
                for offset in range(horizon)
            )
        )

    labelled = with_label(
        create_literal_table(spark, days, "aircraft_id string, day date"),
        create_literal_table(spark, events, "aircraft_id string, event_day date"),
        horizon,
    )
    assert_same_rows(labelled, [(*row, compute_expected_label(*row)) for row in days])
