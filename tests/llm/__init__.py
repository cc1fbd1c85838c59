"""Tests for the corpus operators. All generated texts are synthetic."""
