"""Readers, writers and the declared schemas of all inputs."""
