"""Shared test helpers for building small exports and comparing results."""
