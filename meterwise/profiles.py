"""Model input and output layout, and meter profiles.

A profile bundles what differs between the two kinds of meter the jobs
handle: interval meters (15-minute readings, optionally split into two legs)
and high-frequency sensor meters.  It fixes the placeholder weather ranges and
the appliances reported after scoring.  Profiles are resolved once, up front,
so an unknown name fails before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass

# The model's input layout: the nine per-slot features, in this order.
FEATURES = (
    "dayofmonth", "dayofweek", "dayofyear", "dewPoint", "is_holiday",
    "month", "temperature", "total", "weekofyear",
)

# The model's output layout: appliance names by zero-based output index.
APPLIANCES = (
    "air_condition", "dishwasher", "dryer", "ev", "furnace",
    "oven", "pool_pump", "refrigerator", "washer", "water_heater",
)

WINDOW_SLOTS = 96          # slots per feature window
STEP_MINUTES = 15          # minutes per slot, stored as ``sliding_window``
SLOT_SECONDS = STEP_MINUTES * 60


@dataclass(frozen=True)
class Profile:
    name: str
    temperature_range: tuple[int, int]   # inclusive, degrees F
    dew_point_range: tuple[int, int]     # inclusive, degrees F
    excluded_appliances: tuple[str, ...] = ()
    kept_appliances: tuple[str, ...] | None = None   # None keeps all but excluded

    def reported_appliances(self) -> tuple[str, ...]:
        if self.kept_appliances is not None:
            return tuple(a for a in APPLIANCES if a in self.kept_appliances)
        return tuple(a for a in APPLIANCES if a not in self.excluded_appliances)


INTERVAL = Profile(
    name="interval",
    temperature_range=(32, 83),
    dew_point_range=(28, 43),
    excluded_appliances=("pool_pump",),
)

SENSOR = Profile(
    name="sensor",
    temperature_range=(43, 73),
    dew_point_range=(38, 65),
    kept_appliances=("refrigerator", "water_heater"),
)

PROFILES = {p.name: p for p in (INTERVAL, SENSOR)}


def resolve_profile(profile: "str | Profile") -> Profile:
    """Return the profile for a name; unknown names fail immediately."""
    if isinstance(profile, Profile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(
            f"unknown profile {profile!r}; expected one of {sorted(PROFILES)}") from None
