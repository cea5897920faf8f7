"""US state code expansion used by both feeds."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Postal codes of the 50 states and DC, then Guam, the Virgin Islands, Puerto
# Rico and the three armed-forces codes, with the names the feeds publish.
# Matching is exact: case and spaces count; AS and MP are deliberately absent.
STATE_NAMES = {
    "AK": "Alaska",
    "AL": "Alabama",
    "AR": "Arkansas",
    "AZ": "Arizona",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DC": "District of Columbia",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "IA": "Iowa",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "MA": "Massachusetts",
    "MD": "Maryland",
    "ME": "Maine",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MO": "Missouri",
    "MS": "Mississippi",
    "MT": "Montana",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "NE": "Nebraska",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NV": "Nevada",
    "NY": "New York",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VA": "Virginia",
    "VT": "Vermont",
    "WA": "Washington",
    "WI": "Wisconsin",
    "WV": "West Virginia",
    "WY": "Wyoming",
    "GU": "Guam",
    "VI": "Virgin Islands",
    "PR": "Puerto Rico",
    "AE": "Armed forces - Europe",
    "AA": "Armed forces - America",
    "AP": "Armed forces - Pacific",
}


def state_map() -> Column:
    """The dictionary as a literal map; Catalyst folds it into a constant."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_NAMES.items())])


def state_name(code: Column) -> Column:
    """Full name for a known code, null for an unknown or null code."""
    return F.try_element_at(state_map(), code)


def is_known_state(code: Column) -> Column:
    return F.coalesce(code.isin(list(STATE_NAMES)), F.lit(False))
