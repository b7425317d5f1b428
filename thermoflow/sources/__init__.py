"""Readers, parsers and writers for sensor and text inputs."""
