"""Tests for the text operators. All test texts are synthetic."""
