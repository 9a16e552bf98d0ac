"""Watch time on hand-made events: limits, ties, repeats and unknown durations."""

import json

from coursepulse import schemas
from coursepulse.plans.media_use import media_watch_time
from coursepulse.settings import ACCEPTED_MEDIA_APPS

from conftest import t


def test_watch_time(spark):
    def event(actor, medium, seconds, action):
        text = json.dumps({"actor": {"id": actor}, "object": {"id": f"https://media.example.test/{medium}"}})
        return (t(2025, 9, 1, 23, 59 + seconds // 60 - 1, seconds % 60), ACCEPTED_MEDIA_APPS[0], "MediaEvent", action, text)

    rows = [
        event("a", "m1", 0, "Started"), event("a", "m1", 0, "Started"), event("a", "m1", 30, "Seeked"), event("a", "m1", 40, "Paused"),
        event("a", "m1", 50, "Resumed"), event("a", "m1", 50, "Ended"), event("a", "m1", 55, "Ended"),
        event("b", "m1", 0, "Paused"), event("b", "m1", 9, "Started"),
        event("a", "m2", 0, "Started"), event("a", "m2", 10, "Ended"), event("b", "m2", 0, "Started"), event("b", "m2", 11, "Ended"),
        event("a", "m3", 0, "Started"), event("a", "m3", 5, "Ended"),
    ]
    entries = spark.createDataFrame([("m1", 100), ("m2", 10), ("m3", None), ("m4", 5)], "id string, duration long")
    events = spark.createDataFrame(rows, schemas.CALIPER_EVENTS)
    found = {r.id: (r.watched_seconds, r.watchers) for r in media_watch_time(entries, events).collect()}
    assert found == {"m1": (45.0, 1), "m2": (10.0, 1), "m3": (None, None), "m4": (0.0, 0)}
