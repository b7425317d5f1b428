"""DataFrame operators: routing, text, windows, rolling aggregates, alerts, user functions."""
