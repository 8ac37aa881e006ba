"""Runnable jobs: each validates its inputs, computes and writes results, and reports metrics."""
