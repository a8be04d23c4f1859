"""Test suite for coursetrail."""
