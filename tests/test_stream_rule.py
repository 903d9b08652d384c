"""The stream rule against its literal statement, over random arrival orders with late events."""

import math
import time
from types import SimpleNamespace

from hypothesis import given, settings
from hypothesis import strategies as st

from txnrisk.streaming.state import HOUR_US, WINDOW_US, AccountFeatures, Counts, History, exact, parts, rounded

MINUTE = HOUR_US // 60
EVENTS = st.lists(st.tuples(st.integers(0, 6000), st.integers(-1000, 100000)), min_size=1, max_size=40)


def literal(minutes, amounts, strict):
    """Drop history older than t - 24 h, count what is left (strictly earlier with `strict`), then append."""
    hist = []
    out = []
    for m, a in zip(minutes, amounts):
        t = m * MINUTE
        hist = [(ts, x) for ts, x in hist if ts >= t - WINDOW_US]
        kept = [(ts, x) for ts, x in hist if ts < t] if strict else hist
        out.append((len(kept), math.fsum(x for _, x in kept)))
        hist.append((t, a))
    return out


def deliver(batches, strict=False):
    """All features of an account whose state is stored and read again between micro-batches."""
    totals, hours, out = Counts().stored(), {}, []
    for batch in batches:
        history = History(Counts(*totals), lambda hour: Counts(*hours[hour]))
        out += [history.deliver(int(m * MINUTE), a / 100, strict) for m, a in batch]
        for hour, times in history.opened.items():
            hours[hour] = times.stored()
            if not times.at:
                del hours[hour]
        totals = history.hours.stored()
        assert totals[0] == sorted(hours) and history.count == sum(sum(h[1]) for h in hours.values())
    return out


@settings(max_examples=200, deadline=None)
@given(EVENTS, st.booleans())
def test_history_matches_the_literal_rule(events, strict):
    assert deliver([events], strict) == literal([m for m, _ in events], [a / 100 for _, a in events], strict)


@settings(max_examples=200, deadline=None)
@given(EVENTS, st.integers(0, 40), st.integers(0, 40), st.booleans())
def test_splitting_into_micro_batches_changes_nothing(events, first, second, strict):
    a, b = sorted((first, second))
    assert deliver([events[:a], events[a:b], events[b:]], strict) == deliver([events], strict)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 100), min_size=1, max_size=40))
def test_ordered_arrivals_equal_batch_window_plus_earlier_ties(hours):
    hours = sorted(hours)
    for i, (count, _) in enumerate(deliver([[(h * 60, 1) for h in hours]])):
        ties_before = sum(1 for g in hours[:i] if g == hours[i])
        assert count == sum(1 for g in hours if hours[i] - 24 <= g < hours[i]) + ties_before


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), max_size=20))
def test_sums_are_exact(amounts):
    total = sum(map(exact, amounts))
    assert sum(map(exact, parts(total))) == total
    try:
        assert rounded(total) == math.fsum(amounts)
    except OverflowError:
        pass


def test_time_grows_in_proportion_to_a_busy_account():
    def seconds(n):
        started = time.process_time()
        deliver([[(i * 1440 * 3 / n, 5) for i in range(n)]])
        return time.process_time() - started

    seconds(1000)
    assert seconds(100_000) < 30 * seconds(10_000)


class Store:
    """State variables of one account in memory, which count how often they are used."""

    def __init__(self):
        self.value, self.entries, self.timers, self.uses = None, {}, set(), 0

    def getValueState(self, name, schema):
        return SimpleNamespace(get=lambda: self.use(self.value), update=lambda value: self.use(setattr(self, "value", value)))

    def getMapState(self, name, key, schema):
        entries = self.entries
        return SimpleNamespace(
            getValue=lambda k: self.use(entries[k]), updateValue=lambda k, v: self.use(entries.update({k: v})),
            removeKey=lambda k: self.use(entries.pop(k)),
        )

    def registerTimer(self, at):
        self.use(self.timers.add(at))

    def deleteTimer(self, at):
        self.use(self.timers.remove(at))

    def use(self, result):
        self.uses += 1
        return result


def process(store, minutes, amounts, first, **options):
    processor = AccountFeatures(**options)
    processor.init(store)
    rows = [
        {"published_at": first + i, "topic_partition": 0, "topic_offset": first + i, "account_id": "a", "timestamp": None,
         "amount": a / 100, "event_us": m * MINUTE}
        for i, (m, a) in enumerate(zip(minutes, amounts))
    ]
    return [(r["txn_count_24h"], r["amount_sum_24h"]) for r in processor.handleInputRows(("a",), iter(rows), None)]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4000), st.integers(-1000, 100000)), min_size=1, max_size=300), st.integers(1, 150), st.booleans())
def test_quiet_and_busy_accounts_follow_the_literal_rule(events, size, strict):
    """Accounts pass from one form of storage to the other and back; one timer stands for the last event."""
    store, found = Store(), []
    minutes, amounts = [m for m, _ in events], [a for _, a in events]
    for i in range(0, len(events), size):
        found += process(store, minutes[i : i + size], amounts[i : i + size], i, strict=strict, evict=True)
        assert store.timers == {(max(minutes[: i + size]) * MINUTE + WINDOW_US) // 1000 + 1}
        assert set(store.entries) == ({(hour,) for hour in store.value[0]} if store.value[3] else set())
    assert found == literal(minutes, [a / 100 for a in amounts], strict)


def test_a_quiet_account_costs_one_read_and_one_write():
    store = Store()
    for day in range(3):
        before = store.uses
        process(store, [day * 1440, day * 1440 + 70], [5, 6], day * 2)
        assert store.uses - before == 2
