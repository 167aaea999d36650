"""Tests for the corpus operators."""
