"""Naming conventions and operating limits for the plant.

Every unit (vessel) has a redundant pair of probes ("twins") for each sensor type. Their names are
the sensor type followed by 1 or 2.
"""

SENSOR_TYPES = ("temp", "ph")
SENSORS = ("temp1", "temp2", "ph1", "ph2")

CULTIVATION = "cultivation"

# Batch ids: the sentinel for idle time, the prefix for test runs, and the maximum length.
IDLE_BATCH_ID = "NaN"
TEST_BATCH_PREFIX = "TEST"
MAX_BATCH_ID_LENGTH = 10

# A batch id starts with its product code.
PRODUCT_CODE_LENGTH = 2

# Maximum allowed difference between twin sensors, in degrees Celsius and pH units.
TWIN_TOLERANCE = {"temp": 0.6, "ph": 0.1}

# Operating range during cultivation; both bounds are inclusive.
LOWER_LIMITS = {"temp": 29.0, "ph": 5.9}
UPPER_LIMITS = {"temp": 39.0, "ph": 7.5}

# A longer gap between a sensor's readings counts as an outage.
MAX_GAP_SECONDS = 180


def twins_of(sensor_type: str) -> tuple[str, str]:
    """Return the names of sensors 1 and 2 for a sensor type."""
    if sensor_type not in SENSOR_TYPES:
        raise ValueError(
            f"unknown sensor type {sensor_type!r}; expected one of {SENSOR_TYPES}"
        )
    return f"{sensor_type}1", f"{sensor_type}2"
