"""Test data builders and simple, unoptimised Python reference implementations of the jobs."""
