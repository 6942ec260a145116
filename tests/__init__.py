"""Tests for the placewise library."""
