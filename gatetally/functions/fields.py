"""Field-level transformations for login and stats records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LOCALE = "UNK"

# The device types that apps are expected to report, after normalisation.
DEVICE_TYPES = ("android", "ios", "kiosk", "smart tv", "web")


def locale_or_unknown(locale: Column) -> Column:
    """Replace a null locale with ``UNK``. Other values, including empty strings, are unchanged."""
    return F.coalesce(locale, F.lit(UNKNOWN_LOCALE))


def normal_device_type(device_type: Column) -> Column:
    """Lowercase and trim the device type. Tabs, line breaks and inner spaces are preserved."""
    return F.lower(F.trim(device_type))


def stats_key(window: Column, locale: Column) -> Column:
    """Return the 32-bit Murmur3 message key for a window and locale.

    The key distributes messages across topic partitions. Hashes can collide, so it must not be
    used to identify a group.
    """
    return F.hash(window, locale)


def pseudonymise(value: Column, salt: str) -> Column:
    """Return the hex SHA-256 digest of the salt followed by the value, or null for null input."""
    return F.sha2(F.concat(F.lit(salt), value), 256)
