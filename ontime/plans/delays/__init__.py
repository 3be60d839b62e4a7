"""Delay rates and comparisons by carrier, flight number, route, airport and time."""
