"""Per-account 24-hour history kept as streaming state.

For each account, deliveries are handled in arrival order (publish time, then
partition and offset).  Before a delivery is counted, history older than its
event time minus 24 hours is dropped for good; the count and amount sum of
what remains are its features, and the delivery then joins the history.
Earlier arrivals with the same or a later event time therefore count, and a
late delivery cannot bring pruned history back.  With `strict`, only history
strictly before the delivery's event time counts, which equals the batch
window when arrivals follow event time.

Most accounts do little in a day, and every access to the state store costs more
than the work on a delivery.  The history of such an account is one value, with a
count and amount per event time: one read and one write per micro-batch.  The
history of a busier account is cut by event hour.  Each hour is a map entry of its
own, and the value holds the totals of all hours.  A micro-batch thus reads and
writes only the hours that it touches, and a delivery costs the same however much
its account did that day.  Sums are kept exact and rounded once, so they do not
depend on micro-batch boundaries.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

HOUR_US = 3600 * 1_000_000
WINDOW_US = 24 * HOUR_US

FEATURE_SCHEMA = (
    "topic_partition int, topic_offset bigint, account_id string, timestamp timestamp_ntz, amount double, "
    "txn_count_24h bigint, amount_sum_24h double"
)
SNAPSHOT_SCHEMA = (
    "account_id string, last_published_at timestamp_ntz, last_partition int, last_offset bigint, "
    "entries bigint, oldest_us bigint, newest_us bigint, amount_sum double"
)
def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


# Places in time (hours, or event times within an hour), each with its count and the parts of its exact sum.
STATE_SCHEMA = "at array<bigint>, counts array<bigint>, sums array<array<double>>"

# The value of an account: its hours, or the event times themselves while they are few.
VALUE_SCHEMA = f"{STATE_SCHEMA}, by_hour boolean"
FEW_TIMES = 64

# Every double is a whole multiple of two to the power of minus this.
_UNIT = 1074


def exact(amount: float) -> int:
    """An amount in the smallest unit of doubles; an infinite one counts as the largest double."""
    amount = min(max(amount, -sys.float_info.max), sys.float_info.max)
    numerator, denominator = amount.as_integer_ratio()
    return numerator << (_UNIT + 1 - denominator.bit_length())


def rounded(total: int) -> float:
    """The double nearest to an exact sum."""
    try:
        return total / (1 << _UNIT)
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def parts(total: int) -> list[float]:
    """Doubles that add up to an exact sum; one or two for amounts of money."""
    found = []
    while total:
        found.append(min(max(rounded(total), -sys.float_info.max), sys.float_info.max))
        total -= exact(found[-1])
    return found


class Counts:
    """Counts and exact amount sums by place in time, in order."""

    def __init__(self, at: Iterable[int] = (), counts: Iterable[int] = (), sums: Iterable[Iterable[float]] = ()):
        self.at, self.counts = list(at), list(counts)
        self.sums = [sum(map(exact, p)) for p in sums]

    def stored(self) -> tuple[list[int], list[int], list[list[float]]]:
        return self.at, self.counts, [parts(s) for s in self.sums]

    def add(self, at: int, count: int, amount: int) -> None:
        """Add to a place; one whose count falls to zero goes."""
        i = bisect_left(self.at, at)
        if i == len(self.at) or self.at[i] != at:
            self.at.insert(i, at)
            self.counts.insert(i, 0)
            self.sums.insert(i, 0)
        self.counts[i] += count
        self.sums[i] += amount
        if not self.counts[i]:
            del self.at[i], self.counts[i], self.sums[i]

    def since(self, at: int) -> tuple[int, int]:
        """Count and sum of this place and all later ones."""
        i = bisect_left(self.at, at)
        return sum(self.counts[i:]), sum(self.sums[i:])

    def drop_before(self, at: int) -> tuple[int, int]:
        """Remove all earlier places; returns their count and sum."""
        i = bisect_left(self.at, at)
        gone = sum(self.counts[:i]), sum(self.sums[:i])
        if i:
            del self.at[:i], self.counts[:i], self.sums[:i]
        return gone


class History:
    """What one account did within the window, by hour; `load` gives the stored event times of an hour."""

    def __init__(self, hours: Counts, load: Callable[[int], Counts], window_us: int = WINDOW_US):
        self.hours, self.load, self.window_us = hours, load, window_us
        self.count, self.total = sum(hours.counts), sum(hours.sums)
        self.opened: dict[int, Counts] = {}

    @classmethod
    def of_times(cls, times: Counts, window_us: int = WINDOW_US) -> History:
        """A history whose event times are all at hand."""
        hours, opened = Counts(), {}
        for at, count, amount in zip(times.at, times.counts, times.sums):
            hours.add(at // HOUR_US, count, amount)
            opened.setdefault(at // HOUR_US, Counts()).add(at, count, amount)
        history = cls(Counts(), opened.get, window_us)
        history.hours, history.opened = hours, opened
        history.count, history.total = sum(times.counts), sum(times.sums)
        return history

    def few_times(self, most: int = FEW_TIMES) -> Counts | None:
        """All event times, or None if there are more than `most` or some hours were not read."""
        opened = [self.opened.get(hour) for hour in self.hours.at]
        if None in opened or sum(len(times.at) for times in opened) > most:
            return None
        found = Counts()
        for times in opened:
            found.at += times.at
            found.counts += times.counts
            found.sums += times.sums
        return found

    def open(self, hour: int) -> Counts:
        """The event times of an hour; read once, and only if the hour holds any."""
        if hour not in self.opened:
            known = self.hours.at
            i = bisect_left(known, hour)
            self.opened[hour] = self.load(hour) if i < len(known) and known[i] == hour else Counts()
        return self.opened[hour]

    def deliver(self, at: int, amount: float, strict: bool = False) -> tuple[int, float]:
        """The features of a delivery at an event time in microseconds, which then joins the history."""
        self._drop_before(at - self.window_us)
        count, total = self.count, self.total
        hour, amount = at // HOUR_US, exact(amount)
        if strict:
            for n, s in (self.hours.since(hour + 1), self.open(hour).since(at)):
                count, total = count - n, total - s
        self.open(hour).add(at, 1, amount)
        self._change(hour, 1, amount)
        return count, rounded(total)

    def _change(self, hour: int, count: int, amount: int) -> None:
        self.hours.add(hour, count, amount)
        self.count += count
        self.total += amount

    def _drop_before(self, at: int) -> None:
        hour = at // HOUR_US
        while self.hours.at and self.hours.at[0] < hour:
            first = self.hours.at[0]
            self.opened[first] = Counts()
            self._change(first, -self.hours.counts[0], -self.hours.sums[0])
        if self.hours.at and self.hours.at[0] == hour:
            count, total = self.open(hour).drop_before(at)
            if count:
                self._change(hour, -count, -total)

    def ends(self) -> tuple[int, int]:
        """The first and last event time; the history must hold one."""
        return self.open(self.hours.at[0]).at[0], self.open(self.hours.at[-1]).at[-1]


def _arrival(row: Row) -> tuple:
    return row["published_at"], row["topic_partition"], row["topic_offset"]


class AccountFeatures(StatefulProcessor):
    """Emits one feature row per delivery, with the columns in `carry`.

    Rows need `event_us`, the event time in microseconds.  With `evict`, an account's
    state goes once the watermark has passed a whole window beyond its last event.
    """

    def __init__(self, strict: bool = False, window_us: int = WINDOW_US, carry: tuple[str, ...] = (), evict: bool = False):
        self.strict, self.window_us, self.carry, self.evict = strict, window_us, carry, evict

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", VALUE_SCHEMA)
        self.hours = handle.getMapState("hours", "hour bigint", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        *value, by_hour = self.totals.get() or ((), (), (), False)
        stored = Counts(*value)
        if by_hour:
            history = History(stored, lambda hour: Counts(*self.hours.getValue((hour,))), self.window_us)
        else:
            history = History.of_times(stored, self.window_us)
        timer = self._expiry(history) if self.evict and stored.at else None
        yield from self.results(history, sorted(rows, key=_arrival))
        self._store(history, set(stored.at) if by_hour else set())
        if self.evict and timer != (expiry := self._expiry(history)):
            if timer is not None:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(expiry)

    def _store(self, history: History, entries: set[int]) -> None:
        """Store a history; `entries` are the hours that have a map entry."""
        few = history.few_times()
        if few:
            for hour in entries:
                self.hours.removeKey((hour,))
            self.totals.update((*few.stored(), False))
            return
        for hour, times in history.opened.items():
            if times.at:
                self.hours.updateValue((hour,), times.stored())
            elif hour in entries:
                self.hours.removeKey((hour,))
        self.totals.update((*history.hours.stored(), True))

    def _expiry(self, history: History) -> int:
        """When the account may go, in milliseconds: its last event has left the window."""
        return (history.ends()[1] + self.window_us) // 1000 + 1

    def results(self, history: History, rows: list[Row]) -> Iterator[Row]:
        result = Row(*_names(FEATURE_SCHEMA), *self.carry)
        for row in rows:
            count, total = history.deliver(row["event_us"], row["amount"], self.strict)
            position = row["topic_partition"], row["topic_offset"], row["account_id"], row["timestamp"], row["amount"]
            yield result(*position, count, total, *(row[name] for name in self.carry))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.totals.clear()
        self.hours.clear()
        return iter(())

    def close(self) -> None:
        pass


class AccountSnapshots(AccountFeatures):
    """Emits the history that an account holds after each micro-batch."""

    def results(self, history: History, rows: list[Row]) -> Iterator[Row]:
        for row in rows:
            history.deliver(row["event_us"], row["amount"])
        last = rows[-1]
        result = Row(*_names(SNAPSHOT_SCHEMA))
        yield result(last["account_id"], *_arrival(last), history.count, *history.ends(), rounded(history.total))
