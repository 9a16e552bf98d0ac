"""Institution settings the jobs are parameterised by.

Every job takes these as arguments; ``Settings()`` holds the defaults of the
campus deployment the tables describe.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

UTC = dt.timezone.utc

# Media player applications whose events count as media use.
ACCEPTED_MEDIA_APPS = (
    "https://media.campus.example.edu/caliper/info/app/VideoEdApp",
    "https://4417-2.video.partner.example.com/caliper/info/app/VideoEdApp",
)

# JSON path of the course id inside a caliper event, and of the actor id.
EVENT_COURSE_ID_PATH = "$.object.extensions.kaf:course_id"
EVENT_ACTOR_PATH = "$.actor.id"
EVENT_ID_PATH = "$.id"
EVENT_OBJECT_PATH = "$.object.id"

# Media category paths that name a course channel start with this prefix;
# the course id is the fourth '>'-separated field, and in-context channels
# end with the suffix.
CATEGORY_COURSE_PREFIX = "LMS_Campus>site>channels>"
CATEGORY_IN_CONTEXT_SUFFIX = ">InContext"

# Start of the very first incremental load, used when a target table is empty.
DEFAULT_FIRST_MARK = dt.datetime(2020, 3, 1, 0, 0, 0, tzinfo=UTC)

# Time formats used by the LMS REST API and by the meeting history API.
LMS_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
MEETING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MEETING_TIME_ZONE = "America/New_York"

# Allowed course states of the stored course table.
COURSE_STATES = ("available", "unpublished", "completed", "deleted")


@dataclass(frozen=True)
class Settings:
    """Parameters of one deployment; override per run."""

    inventory_terms: tuple[int, ...] = (5201, 5202, 5203, 5204)
    placement_terms: tuple[int, ...] = (5202, 5203)
    media_apps: tuple[str, ...] = ACCEPTED_MEDIA_APPS
    media_event_type: str = "MediaEvent"
    media_start_action: str = "Started"
    course_id_path: str = EVENT_COURSE_ID_PATH
    category_prefix: str = CATEGORY_COURSE_PREFIX
    in_context_suffix: str = CATEGORY_IN_CONTEXT_SUFFIX
    first_mark: dt.datetime = DEFAULT_FIRST_MARK
    as_of: dt.datetime = dt.datetime(2025, 12, 19, 12, 0, 0, tzinfo=UTC)
    meeting_label: str = "ZOOM"
    meeting_time_zone: str = MEETING_TIME_ZONE
    script_key: str = "scid"
    warehouse_time_key: str = "canvasdatadate"
    #: Lasting folder of the tables that load jobs write; a new folder for each run if None.
    store: str | None = None


DEFAULTS = Settings()
