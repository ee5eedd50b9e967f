"""Composed jobs: table loads, post-load reports and path-level entry points."""
