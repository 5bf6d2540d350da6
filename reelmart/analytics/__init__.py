"""User, movie and genre analytics for dashboards, in addition to the nine published views."""
