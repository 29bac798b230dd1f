"""Test data builders and result comparison helpers. All rows built here are synthetic."""
