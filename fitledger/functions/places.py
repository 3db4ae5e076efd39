"""Classifying free-text slot locations into place types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Place types, in the order their substring tests are tried (first match wins).
PLACE_TYPES = ["Gym", "Online", "Outdoor", "Other"]


def place_type(location: Column) -> Column:
    """Gym / Online / Outdoor / Other from a location text, case-insensitive.

    'gym' anywhere wins first, then 'online' or 'home', then 'outdoor';
    anything else, NULL included, is Other.  So 'Home Gym' is Gym and
    'Home visit' is Online.
    """
    loc = F.lower(location)
    return (F.when(loc.contains("gym"), "Gym")
            .when(loc.contains("online") | loc.contains("home"), "Online")
            .when(loc.contains("outdoor"), "Outdoor")
            .otherwise("Other"))
