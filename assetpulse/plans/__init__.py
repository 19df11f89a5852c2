"""Composed jobs: a landing seen through every layer, the warehouse build, runnable jobs."""
