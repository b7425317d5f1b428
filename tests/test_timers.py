"""The timer processor's chunks, on states held in plain dictionaries."""

import random

import numpy as np
import pandas as pd
import pytest

from thermoflow.streaming.timers import NO_DEADLINE, READING, RisingTimerProcessor


class Value:
    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Mapped(dict):
    containsKey = dict.__contains__
    getValue = dict.__getitem__
    updateValue = dict.__setitem__
    removeKey = dict.__delitem__


class Handle:
    def __init__(self):
        self.timers = set()
        self.registerTimer = self.timers.add
        self.deleteTimer = self.timers.remove

    def getValueState(self, name, schema):
        return Value()

    def getMapState(self, name, key, value):
        return Mapped()


class Counted(RisingTimerProcessor):
    followed = 0

    def follow(self, state, readings):
        self.followed += len(readings)
        return super().follow(state, readings)


def started(**options):
    processor = Counted(**options)
    processor.init(Handle())
    return processor


def made_up_readings(n, seed=3):
    rng = random.Random(seed)
    return [(i, 1000 + i + rng.randint(-2, 2), rng.choice([float("nan"), 0.0, *range(1, 9)])) for i in range(n)]


def feed(processor, rows, alerts):
    for out in processor.handleInputRows(("s",), iter([pd.DataFrame(rows, columns=list(READING.names))]), None):
        for r in out.itertuples():
            alerts[r.fire_at] = alerts.get(r.fire_at, 0) + r.change


@pytest.mark.parametrize("order", ["landed", "reversed", "shuffled"])
def test_chunks_give_the_alerts_of_one_pass(order):
    rows = made_up_readings(600)
    batches = [rows[i : i + 17] for i in range(0, 600, 17)]
    if order == "reversed":
        batches.reverse()
    elif order == "shuffled":
        random.Random(1).shuffle(batches)
    processor, alerts = started(chunk_rows=16), {}
    for batch in batches:
        feed(processor, batch, alerts)
    passed, state = processor.follow((0.0, NO_DEADLINE), np.array(rows, READING))
    want = {}
    for deadline in passed:
        want[deadline // 1000] = want.get(deadline // 1000, 0) + 1
    assert {k: n for k, n in alerts.items() if n} == want
    assert processor.handle.timers == ({state[1]} - {NO_DEADLINE})


def test_late_reading_is_followed_in_its_neighbourhood_only():
    rows = made_up_readings(20_000)
    late = rows.pop(5_000)
    processor, alerts = started(chunk_rows=64), {}
    feed(processor, rows, alerts)
    processor.followed = 0
    feed(processor, [late], alerts)
    assert processor.followed < 1_000


def test_state_stays_flat_when_disorder_is_bounded():
    rows = made_up_readings(10_000)
    processor, free = started(disorder=100, chunk_rows=50), started(chunk_rows=50)
    alerts, want, most = {}, {}, 0
    for i in range(0, 10_000, 100):
        feed(processor, rows[i : i + 100], alerts)
        feed(free, rows[i : i + 100], want)
        most = max(most, sum(len(packed) for packed, in processor.chunks.values()) // READING.itemsize)
    assert alerts == want
    assert most <= 400
    with pytest.raises(ValueError, match="behind the newest"):
        feed(processor, rows[:1], alerts)
