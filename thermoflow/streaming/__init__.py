"""Structured Streaming: sinks and runners, keyed-state folds, timers."""
