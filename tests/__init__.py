"""Tests for the racetrace package."""
