"""Test that recording a feed does one ledger lookup but still appends one batch per day."""

from datetime import timedelta

from postsieve.columns import FEED_SCHEMA
from postsieve.plans.feed_ledger import read_first_seen_days, remember_feed
from tests.helpers import DAY, NOON, bag, make_posting, table, urls


def test_ledger_is_queried_once_for_all_days(spark, store, monkeypatch):
    listings = [
        (0, "old"),
        (0, "a"),
        (1, "a"),
        (1, "old"),
        (2, "b"),
        (2, "a"),
        (2, None),
    ]
    rows = [
        make_posting(n, u, listed_at=NOON + timedelta(day))
        for n, (day, u) in enumerate(listings)
    ]
    feed_df = table(spark, FEED_SCHEMA, rows)
    lookup_calls = []
    original_unseen = store.ledger.unseen
    monkeypatch.setattr(
        store.ledger,
        "unseen",
        lambda df: lookup_calls.append(df) or original_unseen(df),
    )
    store.ledger.absorb(urls(spark, "old"))

    remember_feed(store, feed_df)
    assert len(lookup_calls) == 1
    assert list(store.ledger.layout().loose.values()) == [1, 1, 0, 1]
    expected = {("old", None): 1, ("a", DAY): 1, ("b", DAY + timedelta(2)): 1}
    assert bag(read_first_seen_days(store)) == expected

    remember_feed(store, feed_df)
    assert bag(read_first_seen_days(store)) == expected
