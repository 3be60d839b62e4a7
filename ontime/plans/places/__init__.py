"""Place data and opening hours from a place-details API."""
