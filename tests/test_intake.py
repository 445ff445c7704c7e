"""Archives that land in a folder: damaged, repeated and late files, read in several runs. All files are made up for the test."""

import datetime as dt
import io
import os
import random
import zipfile

import pytest

from tonegap.operators.sentiment import recent_tone
from tonegap.streaming.intake import ArchiveIntake

SLOT = dt.datetime(2024, 12, 30, 9)


def _archive(lines):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("first.csv", "\n".join(lines))
    return out.getvalue()


def _line(record, tone, series, themes="ECON_X;"):
    fields = [""] * 28
    fields[0], fields[1], fields[6], fields[15], fields[27] = record, "20241230090000", themes, tone, series
    return "\t".join(fields)


def _land(folder, drop_id, minutes, name, content):
    micros = int((SLOT + dt.timedelta(minutes=minutes)).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
    path = f"{folder}/drop_id={drop_id}/dropped_at={micros}"
    os.makedirs(path)
    with open(f"{path}/{name}", "wb") as out:
        out.write(content)


def _files():
    """Drop number, minutes after the slot's start, name and bytes."""
    body = [_line(f"r{i}", f"{i}.0,1", " 7 " if i % 2 else "n/a") for i in range(6)]
    good, other = _archive([*body, "short\tline", _line("x", "bad", "7")]), _archive([_line("other", "-4", "8")])
    broken = bytearray(good)
    broken[60:80] = bytes(20)
    a, b, c, d = "20241230090000.a.zip", "20241230090000.b.zip", "20241230091500.c.zip", "no-time.zip"
    return [
        (1, 16, a, good[:100]), (2, 20, a, bytes(broken)), (3, 30, a, good), (4, 35, a, other), (5, 50, b, other), (6, 17, b, b""),
        (7, 70, c, b"<html>error</html>"), (8, 80, d, other), (9, 100, c, _archive([_line("late", "2", "7")])), (10, 101, "20241230100000.e.zip", other),
    ]


@pytest.mark.parametrize("order", [0, 1])
def test_first_readable_delivery_counts_in_any_order(spark, scratch, order):
    files = _files()
    if order:
        random.Random(order).shuffle(files)
    folder, intake = f"{scratch}/landing", ArchiveIntake(spark, f"{scratch}/lake")
    for part in (files[:4], files[4:]):
        for file in part:
            _land(folder, *file)
        intake.run(folder, max_files=3)
    before = intake.deliveries().count()
    intake.run(folder)  # nothing new has landed
    assert intake.deliveries().count() == before == len(files)

    rows = {r.file_name.split(".")[-2]: tuple(r)[2:5] + tuple(r)[6:] for r in intake.report().collect()}
    assert rows == {"a": (4, 2, 3, 7, 6), "b": (2, 1, 5, 1, 1), "c": (2, 1, 9, 1, 1), "no-time": (1, 0, 8, 1, 1), "e": (1, 0, 10, 1, 1)}
    assert {r.drop_id for r in intake.quarantine().where("damage is not null").collect()} == {1, 2, 6, 7}
    lines = sorted((r.drop_id, r.record_id, r.series_id) for r in intake.articles().collect() if r.drop_id == 3)
    assert lines == [(3, f"r{i}", 7 if i % 2 else None) for i in range(6)] + [(3, "x", 7)]

    slots = {r.slot_start: tuple(r)[2:] for r in intake.publish_slots().collect()}
    assert slots == {SLOT: (1, 1, 6, 2.5), SLOT + dt.timedelta(minutes=15): (0, 1, 0, 0.0)}
    _land(folder, 11, 20, "20241230090000.z.zip", _archive([_line("new", "9", "7")]))
    intake.run(folder)
    again = {r.slot_start: tuple(r)[2:] for r in intake.publish_slots().collect()}
    assert again == slots  # what is published stays


def test_tone_of_the_last_day_is_each_series_own(spark):
    dice = random.Random(2)
    start = dt.datetime(2024, 12, 1)
    times = [start + dt.timedelta(hours=6 * n) for n in range(20)]
    tones = [(dice.choice([1, 2, None]), dice.choice(times), dice.randint(-300, 300) / 100) for _ in range(150)]
    ticks = [(s, t) for s in (1, 2, 3) for t in times]
    df = spark.createDataFrame(tones, "series_id long, arrived_at timestamp, t double").selectExpr("series_id", "arrived_at", "cast(t as decimal(38,12)) as tone_exact")
    found = {(r.series_id, r.tick_ts): (r.tone_count, r.sentiment) for r in recent_tone(spark.createDataFrame(ticks, "series_id long, tick_ts timestamp"), df).collect()}
    for series, tick in ticks:
        own = [t for s, at, t in tones if s == series and tick - dt.timedelta(hours=24) < at <= tick]
        count, mean = found[series, tick]
        assert count == len(own) and mean == pytest.approx(sum(own) / len(own) if own else 0.0, abs=0.0051)
